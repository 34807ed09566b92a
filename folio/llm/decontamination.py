"""Benchmark passages in training documents, found by spaced seeds.

A seed is the hash of the tokens that a fixed mask keeps of eight consecutive ones. The
masks ignore some positions, so a passage with a few substituted tokens still shares a seed
with the original: together they hit every stretch of 13 tokens with at most two
substitutions. Around each hit the two texts are laid side by side, and the passage counts
if some 13 tokens in a row agree in at least four fifths of their positions.

Items under 13 tokens are cut into one part more than they can have substitutions, so that one
part is always left as it was; these parts are their seeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.tables import saved

SPAN = 8
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 4, 5, 6, 7))
WORD_BITS = 21  # the filter of seeds has at most 2 ** WORD_BITS words of 64 bits


def _tokens(text: str) -> Column:
    """Hashes of a text's lower-cased runs of letters and digits."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+", -1), "")
    return F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.array().cast("array<bigint>"))


def _seeds(tokens: str) -> Column:
    """All seeds of a token array, mask after mask; each mask has one per start."""
    by_mask = [
        F.expr(f"transform(sequence(0, size({tokens}) - {SPAN}), i -> xxhash64({m}, "
               + ", ".join(f"{tokens}[i + {k}]" for k in mask) + "))")
        for m, mask in enumerate(MASKS)
    ]
    return F.when(F.size(tokens) >= SPAN, F.concat(*by_mask))


def _seeded(table: DataFrame, key: str) -> DataFrame:
    """``key``, ``at`` and ``seed`` for every seed of ``table``'s tokens."""
    each = F.size("tokens") - SPAN + 1
    # The outer form: the plain one adds a test for empty arrays that computes them anew.
    return (
        table.select(key, each.alias("each"), _seeds("tokens").alias("seeds"))
        .select(key, "each", F.posexplode_outer("seeds").alias("at", "seed"))
        .select(key, (F.col("at") % F.col("each")).alias("at"), "seed")
        .where("seed IS NOT NULL")
    )


def _parts(items: DataFrame, window: int, agreement: float) -> DataFrame:
    """``item_id, at, seed, length`` for the parts of every item under ``window`` tokens."""
    n = F.size("tokens")
    parts = F.least(n, n - F.ceil(agreement * n) + 1).cast("int")
    return (
        items.where(n.between(1, window - 1)).select("item_id", "tokens", parts.alias("parts"))
        .select("item_id", "tokens", F.expr("""inline(transform(sequence(0, parts - 1), i -> struct(
            int(i * size(tokens) div parts) AS at, int((i + 1) * size(tokens) div parts) AS end)))"""))
        .select("item_id", "at", F.expr("xxhash64(end - at, slice(tokens, at + 1, end - at))").alias("seed"), F.expr("end - at").alias("length"))
    )


def _stretches(table: DataFrame, key: str, lengths: list[int]) -> DataFrame:
    """``key``, ``at`` and ``seed`` for every stretch of ``table``'s tokens that has one of ``lengths``."""
    each = [
        F.expr(f"""if(size(tokens) < {n}, array(), transform(sequence(0, size(tokens) - {n}), i -> struct(
            i AS at, xxhash64({n}, slice(tokens, i + 1, {n})) AS seed)))""")
        for n in lengths
    ]
    return table.select(key, F.inline_outer(F.concat(*each))).where("seed IS NOT NULL")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 13, agreement: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id`` and ``agreeing`` for every document that holds a benchmark passage.

    ``agreeing`` is the largest number of equal tokens in any ``window`` aligned ones; it
    reaches ``agreement`` of the window, or of the whole item where that is shorter. An item
    of one word is thus found in every document with that word. Null texts have no tokens.
    Equal items are reported each; repeated documents once.
    """
    items = saved(benchmark.select("item_id", _tokens("text").alias("tokens")), "benchmark")
    item_seeds = saved(
        _seeded(items, "item_id").withColumn("length", F.lit(0)).unionByName(_parts(items, window, agreement)).distinct(), "benchmark-seeds"
    ).withColumnRenamed("at", "item_at")
    lengths = [row["length"] for row in item_seeds.where("length > 0").select("length").distinct().collect()]
    # Almost no seed of the corpus is in the benchmark. Each one that is sets a bit in a table of
    # words, small enough to broadcast for a benchmark of any size; most other seeds meet no set bit.
    word, bit = F.col("seed").bitwiseAND(F.lit((1 << WORD_BITS) - 1)), F.shiftrightunsigned("seed", 58).cast("int")
    bits = F.broadcast(item_seeds.groupBy(word.alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(shiftrightunsigned(seed, 58))))").alias("bits")))
    texts = docs.select("doc_id", _tokens("text").alias("tokens"))
    seeds = _seeded(texts, "doc_id")
    if lengths:
        seeds = seeds.unionByName(_stretches(texts, "doc_id", lengths))
    likely = seeds.join(bits, word == F.col("word")).where(F.getbit("bits", bit) == 1).drop("word", "bits")
    hits = saved(
        likely.join(item_seeds, "seed")
        .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct(),
        "benchmark-hits",
    )
    # Side by side: for each position of the item, whether the document has the same token there.
    same = F.transform("item", lambda t, i: (t.eqNullSafe(F.get("tokens", i + F.col("shift")))).cast("int"))
    width = F.least(F.lit(window), F.size("same"))
    best = F.array_max(F.transform(
        F.sequence(F.lit(1), F.size("same") - width + 1),
        lambda i: F.aggregate(F.slice("same", i, width), F.lit(0), lambda a, x: a + x),
    ))
    hit = docs.select("doc_id", "text").join(hits.select("doc_id").distinct(), "doc_id", "left_semi")
    return (
        hit.select("doc_id", _tokens("text").alias("tokens")).join(hits, "doc_id")
        .join(items.select("item_id", F.col("tokens").alias("item")), "item_id")
        .select("doc_id", "item_id", same.alias("same"))
        .select("doc_id", "item_id", best.alias("agreeing"), width.alias("width"))
        .where(F.col("agreeing") >= agreement * F.col("width"))
        .groupBy("doc_id", "item_id").agg(F.max("agreeing").alias("agreeing"))
    )
