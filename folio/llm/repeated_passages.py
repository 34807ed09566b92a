"""Passages that repeat across a corpus, found as runs of consecutive sentences.

From every sentence on, and back from every sentence, the shortest run of at least two
sentences that has enough words is hashed, however many sentences that takes; together these
runs cover a repeated passage from edge to edge. A run that occurs before, in the order of
document and place, is a repeat; a sentence goes if any repeated run covers it. Where a run
overlaps its own first copy, only what lies behind that copy goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.tables import WORD_BREAK, saved, texts

# A sentence with its closing marks and the white space around it; sentences join up to the text.
# Only a blank text has a sentence without words.
SENTENCE = r"\s*+[^.!?\n]*+(?:[.!?]++|\n|$)\s*+"


def _split(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``parts``, the text's sentences."""
    return texts(docs).select(
        "doc_id", F.array_remove(F.regexp_extract_all("text", F.lit(SENTENCE), F.lit(0)), "").alias("parts")
    )


def _runs(docs: DataFrame, least_words: int) -> DataFrame:
    """``doc_id, at, sentences, run`` for the shortest runs of at least ``least_words`` words; ``run`` is a run's hash."""
    plain = F.transform("parts", lambda s: F.trim(F.regexp_replace(s, WORD_BREAK, " ")))
    # The sentence of every word, and the place of every sentence's first word among all words.
    owner = "flatten(transform(plain, (s, i) -> array_repeat(i, if(s = '', 0, length(s) - length(replace(s, ' ', '')) + 1))))"
    heads = "filter(transform(owner, (s, k) -> if(s <=> get(owner, k - 1), -1, k)), k -> k >= 0)"
    # Where the run from each sentence ends, and where the run up to each sentence begins.
    lasts = f"""transform(heads, (h, i) -> if(
        i + 1 < size(heads) AND h + {least_words} <= size(owner), greatest(i + 1, get(owner, h + {least_words} - 1)), null))"""
    firsts = f"""transform(heads, (h, i) -> if(
        i > 0 AND coalesce(get(heads, i + 1), size(owner)) >= {least_words},
        least(i - 1, get(owner, coalesce(get(heads, i + 1), size(owner)) - {least_words})), null))"""
    # A run that is the shortest from both of its ends is listed once.
    places = """concat(
        transform(lasts, (last, i) -> struct(if(last IS NULL, null, i) AS at, last - i + 1 AS sentences)),
        transform(firsts, (first, i) -> struct(if(get(lasts, first) < i, first, null) AS at, i - first + 1 AS sentences)))"""
    hashed = "transform(filter(places, p -> p.at IS NOT NULL), p -> struct(p.at, p.sentences, xxhash64(slice(plain, p.at + 1, p.sentences)) AS run))"
    return (  # the outer form of inline: the plain one adds a test for empty arrays that computes them anew
        _split(docs).select("doc_id", plain.alias("plain")).select("doc_id", "plain", F.expr(owner).alias("owner"))
        .select("doc_id", "plain", "owner", F.expr(heads).alias("heads"))
        .select("doc_id", "plain", F.expr(lasts).alias("lasts"), F.expr(firsts).alias("firsts"))
        .select("doc_id", "plain", F.expr(places).alias("places"))
        .select("doc_id", F.inline_outer(F.expr(hashed))).where("run IS NOT NULL")
    )


def without_repeats(docs: DataFrame, least_words: int = 20, changed_only: bool = False) -> DataFrame:
    """``docs`` without repeated passages: ``doc_id, text, n_sentences, n_removed, copies_of``.

    ``copies_of`` lists the documents that hold the first copies of what was removed. A run
    needs ``least_words`` words to count. Null and empty texts stay empty; a whole repeated
    document keeps no sentence, unless it has just one. ``changed_only`` leaves out
    documents that lose nothing. Rows with one ``doc_id`` are treated as one document.
    """
    runs = _runs(docs, least_words)
    repeats = saved(
        runs.groupBy("run").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "at")).alias("first"))
        .where("copies > 1").select("run", "first"),
        "repeated-runs",
    )
    gone = (
        runs.join(repeats, "run").where(F.struct("doc_id", "at") != F.col("first"))
        .select("doc_id", F.col("first.doc_id").alias("source"), F.expr(
            "sequence(if(doc_id = first.doc_id, greatest(at, first.at + sentences), at), at + sentences - 1)"
        ).alias("covered"))
        .groupBy("doc_id").agg(
            F.array_distinct(F.flatten(F.collect_set("covered"))).alias("gone"),
            F.sort_array(F.collect_set("source")).alias("copies_of"),
        )
    )
    # The places left are found by hashing, not by searching all that is gone for each sentence.
    left = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), "gone")
    return _split(docs).join(gone, "doc_id", "inner" if changed_only else "left").select(
        "doc_id",
        F.when(F.col("gone").isNull(), F.array_join("parts", "")).otherwise(
            F.array_join(F.transform(left, lambda i: F.get("parts", i)), "")
        ).alias("text"),
        F.size("parts").alias("n_sentences"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"),
        F.coalesce("copies_of", F.array().cast("array<bigint>")).alias("copies_of"),
    )
