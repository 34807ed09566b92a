"""Near-duplicate documents by SimHash, linked through vantage-point trees.

A document's 64-bit fingerprint keeps, for each bit, what most of its word shingles have.
Documents whose fingerprints differ in few bits are linked; linked documents form groups.

Distinct fingerprints are dealt to shards by a vantage-point tree: every inner node has a
vantage fingerprint and a radius, with nearer fingerprints on one side and farther ones on
the other. By the triangle inequality, a fingerprint within ``max_bits`` of one on the near
side lies at most ``max_bits`` beyond the radius, so only fingerprints in that shell go to
both sides, and every linked pair meets in some shard. The tree is fitted on a bounded
sample of fingerprints, which decides how even the shards are, not what is found. Where the
sample is too thin to make shards small enough, every shard gets a tree of its own, fitted on
its own sample, so shards don't grow with the corpus. Each is searched by further trees in memory.
"""

from __future__ import annotations

import math
import pickle
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from folio.llm.components import connected_components
from folio.llm.tables import texts, with_python
from folio.session import materialize

SEED = 42
FEWEST = 64  # sampled fingerprints that show well enough where to divide a shard
SLAB = 1 << 20  # fingerprints of one shard that a task deals at a time


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Unsigned fingerprint of a text; 0 without words.

    Words end at ASCII white space and A-Z are lower-cased. Shingles count as often as they
    occur; a text with fewer words than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[: len(words) - width] + 1)).tolist()
    shingles = [joined[a:b] for a, b in zip(starts, ends[width - 1 :].tolist())]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles))
    bits = np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype="i8") > len(shingles)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


class VantageTree:
    """Deals fingerprints to shards so that any two within ``reach`` bits share one."""

    def __init__(self, sample: np.ndarray, reach: int, shard_size: int):
        self.reach, self.shard_size, self.shards = reach, shard_size, 0
        self.root = self._grow(sample)

    def _grow(self, sample: np.ndarray):
        """A node (vantage, radius, near, far), or a shard's number."""
        if len(sample) > self.shard_size and (cut := split(sample, self.reach)):
            vantage, radius, near, far = cut
            return vantage, radius, self._grow(near), self._grow(far)
        self.shards += 1
        return self.shards - 1

    def deal(self, prints: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """(shard, its fingerprints) for every shard that gets some."""
        found, todo = [], [(self.root, prints)]
        while todo:
            node, own = todo.pop()
            if not len(own):
                continue
            if isinstance(node, int):
                found.append((node, own))
                continue
            vantage, radius, near, far = node
            away = np.bitwise_count(own ^ vantage)
            todo += [(near, own[away <= radius + self.reach]), (far, own[away > radius])]
        return found


def split(prints: np.ndarray, reach: int):
    """Vantage, radius, near side with its shell, and far side; None if no cut makes both sides smaller.

    Of a few vantages and radii, the one whose larger side is smallest wins.
    """
    best = None
    for vantage in prints[:: max(1, len(prints) // 8)]:
        within = np.cumsum(np.bincount(np.bitwise_count(prints ^ vantage), minlength=65))
        shell = within[np.minimum(np.arange(65) + reach, 64)]
        larger = np.maximum(shell, len(prints) - within)
        radius = int(np.argmin(larger))
        if best is None or larger[radius] < best[0]:
            best = larger[radius], vantage, radius
    size, vantage, radius = best
    if size > 0.9 * len(prints):
        return None
    away = np.bitwise_count(prints ^ vantage)
    return vantage, radius, prints[away <= radius + reach], prints[away > radius]


def spanning_links(prints: np.ndarray, reach: int, part: int = 512, tile: int = 1 << 20) -> list[tuple[np.ndarray, np.uint64]]:
    """Links (fingerprints, one they are connected to) that join all groups within ``prints``.

    Exact; the number of links is below that of fingerprints in each part. A part that no
    vantage point can divide is searched whole, in tiles of bounded size.
    """
    links, todo = [], [np.unique(prints)]
    while todo:
        rest = todo.pop()
        if len(rest) > part and (cut := split(rest, reach)):
            todo += cut[2:]
            continue
        rest = rest[_has_neighbour(rest, reach, tile)]
        while len(rest):
            first, front, rest = rest[0], rest[:1], rest[1:]
            while len(front) and len(rest):
                near = np.zeros(len(rest), bool)
                step = max(1, tile // len(rest))
                for at in range(0, len(front), step):
                    near |= (np.bitwise_count(front[at : at + step, None] ^ rest) <= reach).any(axis=0)
                front, rest = rest[near], rest[~near]
                if len(front):
                    links.append((front, first))
    return links


def _has_neighbour(prints: np.ndarray, reach: int, tile: int) -> np.ndarray:
    step = max(1, tile // max(1, len(prints)))
    return np.concatenate([np.zeros(0, bool)] + [
        (np.bitwise_count(prints[at : at + step, None] ^ prints) <= reach).sum(axis=1) > 1
        for at in range(0, len(prints), step)
    ])


def _leaf_size(share: float, shard_size: int) -> int:
    """Sampled fingerprints in a shard of ``shard_size``, if ``share`` of all are sampled."""
    return max(FEWEST, int(shard_size * share))


def sharded(prints: DataFrame, reach: int, sample_rows: int, shard_size: int) -> DataFrame:
    """``shard`` and ``print`` such that any two of the distinct ``prints`` within ``reach`` bits share a shard.

    Shards have about ``shard_size`` fingerprints, twice that at most unless the sample misleads
    or no vantage point divides them. No step samples more than about ``sample_rows`` at one place.
    """
    sample_rows = max(sample_rows, 4 * FEWEST)
    share = min(1.0, sample_rows / max(1, prints.count()))
    sampled = prints.sample(share, seed=7).toPandas()["print"].to_numpy("i8").view("u8")
    tree = prints.sparkSession.sparkContext.broadcast(VantageTree(np.sort(sampled), reach, _leaf_size(share, shard_size)))

    def deal(batches):
        for batch in batches:
            for shard, own in tree.value.deal(batch.column(0).to_numpy().view("u8")):
                yield pa.record_batch({"shard": np.full(len(own), shard, "i8"), "print": own.view("i8")})

    shards = prints.mapInArrow(deal, "shard long, print long")
    largest = _leaf_size(share, shard_size) / share
    while largest > 2 * shard_size:
        share = min(1.0, sample_rows / largest)
        shards = _divided(materialize(shards), reach, share, _leaf_size(share, shard_size), math.ceil(largest / SLAB))
        largest = _leaf_size(share, shard_size) / share
    return shards


def _divided(shards: DataFrame, reach: int, share: float, leaf_size: int, slabs: int) -> DataFrame:
    """``shards`` with each divided by a tree of its own, dealt in ``slabs`` so that no task holds a whole large one."""

    def fit(sample: pa.Table) -> pa.Table:
        tree = VantageTree(np.sort(sample.column("print").to_numpy().view("u8")), reach, leaf_size)
        return pa.table({"shard": sample.column("shard")[:1], "tree": pa.array([pickle.dumps(tree)], pa.binary())})

    def deal(slab: pa.Table, fitted: pa.Table) -> pa.Table:
        prints = slab.column("print").to_numpy().view("u8")
        parts = pickle.loads(fitted.column("tree")[0].as_py()).deal(prints) if len(fitted) else [(0, prints)]
        # Shards that happen to get one number are searched together, which loses nothing.
        above = slab.column("shard")[0].as_py() * 1_000_003 if len(slab) else 0
        return pa.table({
            "shard": np.concatenate([np.zeros(0, "i8")] + [np.full(len(own), (above + part) % 2**63, "i8") for part, own in parts]),
            "print": np.concatenate([np.zeros(0, "u8")] + [own for _, own in parts]).view("i8"),
        })

    # Saved, since all slabs of a shard must be dealt by one tree, also after an executor is lost.
    trees = materialize(shards.sample(share, seed=7).groupBy("shard").applyInArrow(fit, "shard long, tree binary"))
    each = trees.select("shard", F.explode(F.expr(f"sequence(0L, {slabs - 1}L)")).alias("slab"), "tree")
    parted = shards.withColumn("slab", F.pmod(F.xxhash64("print"), F.lit(slabs)).cast("long"))
    return parted.groupBy("shard", "slab").cogroup(each.groupBy("shard", "slab")).applyInArrow(deal, "shard long, print long")


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, sample_rows: int = 100_000, shard_size: int = 4096
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links of at most
    ``max_bits`` differing bits. Null and blank texts have fingerprint zero and are linked
    like any other. Distinct fingerprints are compared in shards of about ``shard_size``, made
    by trees that are fitted on about ``sample_rows`` of them each. Repeated rows give repeated
    results, an empty table an empty one.
    """

    @F.pandas_udf("long")
    def prints_of(text: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in text], "u8").view("i8"))

    marked = materialize(with_python(texts(docs)).select("doc_id", prints_of("text").alias("print")))
    distinct = materialize(marked.groupBy("print").agg(F.min("doc_id").alias("first")))

    def link(shard: pa.Table) -> pa.Table:
        found = spanning_links(shard.column("print").to_numpy().view("u8"), max_bits)
        return pa.table({
            "a": np.concatenate([np.zeros(0, "u8")] + [f for f, _ in found]).view("i8"),
            "b": np.repeat(np.array([t for _, t in found], "u8"), [len(f) for f, _ in found]).view("i8"),
        })

    shards = sharded(distinct.select("print"), max_bits, sample_rows, shard_size)
    links = shards.groupBy("shard").applyInArrow(link, "a long, b long")
    groups = connected_components(materialize(links))
    rooted = distinct.join(groups, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = materialize(rooted.join(lowest, "root").select("print", "component_id"))
    return marked.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
