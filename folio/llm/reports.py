"""The package's operators over a folder of tables, one function per report.

Each takes ``(spark, root)``, applies its operator to a whole table and returns one row per
document or page, with digests of the operator's output that are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.decontamination import benchmark_overlaps
from folio.llm.fill_in_middle import fill_in_middle, restored
from folio.llm.main_text import extracted_pages
from folio.llm.merkle import folded, leaf_digest, merkle_proofs
from folio.llm.metric_tree import nearest_by_product
from folio.llm.packing import best_fit_packing
from folio.llm.personal_data import KINDS as PERSONAL
from folio.llm.personal_data import personal_data
from folio.llm.quality_classifier import CompressionClassifier, fit_classifier, quality_scores
from folio.llm.quality_rules import quality_rules
from folio.llm.repeated_passages import without_repeats
from folio.llm.repeated_strings import without_repeated_strings
from folio.llm.secret_scans import BASE_KINDS as SECRETS
from folio.llm.secret_scans import secret_scan
from folio.llm.simhash import simhash_groups
from folio.llm.spans import listed, of_kinds
from folio.llm.tables import read

GOOD = 0.3  # least score of a document to keep


def rule_report(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether the quality rules keep it."""
    judged = quality_rules(read(spark, root, "documents"))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), "kept", "rejected_by",
    )


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels the classifier never learns from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def quality_model(spark: SparkSession, root: str) -> CompressionClassifier:
    return fit_classifier(read(spark, root, "documents"), read(spark, root, "labels").where(~held_out(F.col("doc_id"))))


def classifier_report(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, and whether its label was held out of the training."""
    scores = quality_scores(read(spark, root, "documents"), quality_model(spark, root))
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the items they leak."""
    return benchmark_overlaps(read(spark, root, "documents"), read(spark, root, "benchmark"))


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    return simhash_groups(read(spark, root, "documents"))


def repeated_passage_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the text it keeps once passages that occur elsewhere before are gone."""
    return without_repeats(read(spark, root, "documents"))


def packing_report(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every tokenised document lies in the packed training sequences."""
    return best_fit_packing(read(spark, root, "documents"))


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the basic kinds, and the spans of all kinds."""
    spans = F.col("spans")
    return secret_scan(read(spark, root, "documents")).select(
        "doc_id",
        *(F.size(of_kinds(spans, kind)).cast("long").alias(f"n_{kind}") for kind in SECRETS),
        F.sha2(listed(of_kinds(spans, *SECRETS)), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )


def main_text_report(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page."""
    return extracted_pages(read(spark, root, "pages"))


def repeated_string_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is strings of 200 bytes that occur elsewhere, and a digest of the rest."""
    return without_repeated_strings(read(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the basic kinds, all spans, and the text without them."""
    spans = F.col("spans")
    return personal_data(read(spark, root, "documents")).select(
        "doc_id",
        *(F.size(of_kinds(spans, kind)).cast("long").alias(f"n_{kind}") for kind in PERSONAL),
        F.sha2(listed(of_kinds(spans, *PERSONAL)), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
        "text",
    )


def inner_product_report(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors of greatest inner product for every fiftieth vector, by components in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(256 * x.cast("double"))))
    vectors = read(spark, root, "embeddings").select("vec_id", steps.alias("vector"))
    return nearest_by_product(vectors, vectors.where("vec_id % 50 = 0"))


def fill_in_middle_report(spark: SparkSession, root: str) -> DataFrame:
    """How every document was rearranged for fill-in-the-middle training, with digests of the result and of the text rebuilt from it."""
    made = fill_in_middle(read(spark, root, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"), F.sha2(restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )


def manifest_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's proof that it belongs to the dataset, tried on the document or, for a seventh, on an altered copy."""
    docs = read(spark, root, "documents")
    fields = lambda n_chars: (F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, leaf_digest(*fields(F.col("n_chars") + 1)))
    rows = docs.select("doc_id", "lang", leaf_digest(*fields(F.col("n_chars"))).alias("leaf"), altered.alias("altered"))
    proofs = merkle_proofs(rows, tree="lang", order="doc_id", leaf="leaf")
    tried = folded(F.coalesce("row.altered", "leaf"), F.col("steps"), F.col("siblings"))
    return proofs.select(
        "row.doc_id", "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"), tried.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
