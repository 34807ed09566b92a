"""Prepares a corpus for language-model training, from raw documents to packed sequences.

``STAGES`` names each step with its function of ``(spark, docs, root)``: ``docs`` is what the
step before has kept, ``root`` the folder of the other tables. All but the last return
documents with the columns they came with. ``run`` applies them to ``documents``.

Documents with null or empty text are not good and go first. Rows with one ``doc_id`` stay or
go together; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.decontamination import benchmark_overlaps
from folio.llm.packing import best_fit_packing
from folio.llm.quality_classifier import fit_classifier
from folio.llm.reports import GOOD, held_out
from folio.llm.secret_scans import secret_spans
from folio.llm.simhash import simhash_groups
from folio.llm.spans import redacted
from folio.llm.tables import read, saved, with_python


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    model = fit_classifier(docs, read(spark, root, "labels").where(~held_out(F.col("doc_id"))))
    return with_python(docs).where(model.score(F.col("text")) >= GOOD)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    first = simhash_groups(docs).where("doc_id = component_id").select(F.col("doc_id").alias("first_id"))
    return docs.join(first, docs["doc_id"] == first["first_id"], "left_semi")


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    leaks = benchmark_overlaps(docs, read(spark, root, "benchmark")).select(F.col("doc_id").alias("leaking_id")).distinct()
    return docs.join(leaks, docs["doc_id"] == leaks["leaking_id"], "left_anti")


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces every secret by its kind, and counts the characters anew."""
    found = "secrets"
    while found in docs.columns:
        found += "_"
    marked = with_python(docs).withColumn(found, secret_spans(F.col("text")))
    clean = marked.withColumn("text", redacted(F.col("text"), F.col(found))).drop(found)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs the tokenised documents into training sequences."""
    return best_fit_packing(docs)


STAGES = [
    ("quality_classifier", good_documents),
    ("near_duplicates", without_near_copies),
    ("decontamination", without_benchmark),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed pieces of every document that all stages keep."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, root), name)
    return STAGES[-1][1](spark, docs, root)
