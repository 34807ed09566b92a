"""Byte strings of a fixed length that occur more than once in a corpus, by sorting suffixes.

Equal strings are neighbours in the sorted order of all suffixes. The sort is a merge sort
across the cluster: tasks sort the suffixes of a few documents into runs; each run is cut
at common boundaries and sent front-coded, a suffix being the length it shares with the one
before and the bytes behind; each range's runs are merged by a loser tree that keeps for
every contender what it shares with the last winner, so that no shared byte is compared
again. Two neighbours that share the whole length are a repeat.

Only strings that the sort has to decide on are sorted. Every string is assigned its seed,
the substring of ``SEED`` bytes with the least hash in it; equal strings have equal seeds.
Consecutive strings with one seed form a zone. A zone whose seed occurs once holds no
repeat, and one whose whole text occurs twice holds nothing else. The others are cut into
cells of ``CELL`` strings at fixed distances from the seed, judged alike: the bytes that all
strings of a cell share must occur elsewhere, and a cell whose whole text does is repeated.
What remains are the strings around the ends of repeated passages, one cell for every
different text. These are sorted.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.tables import saved, texts, with_python

SEED = 64
CELL = 8
RUN_STRINGS = 50_000
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
PLACE_BITS = 24


class Hashes:
    """Hashes of any substrings of ``data`` from its running sums; ends are exclusive."""

    def __init__(self, data: bytes):
        n = len(data)
        powers = np.cumprod(np.concatenate(([np.uint64(1)], np.full(max(n - 1, 0), BASE))), dtype="u8")[:n]
        self.back = np.cumprod(np.concatenate(([np.uint64(1)], np.full(n, INVERSE))), dtype="u8")
        self.sums = np.concatenate(([np.uint64(0)], np.cumsum((np.frombuffer(data, "u1").astype("u8") + np.uint64(1)) * powers, dtype="u8")))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.back[start]


def zones(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """First and last string start of every zone, place of its seed, hashes of its seed and of its whole text."""
    count = len(data) - length + 1
    if count < 1:
        return (np.zeros(0, "i8"),) * 5
    hashes = Hashes(data)
    seeds = (hashes.sums[SEED:] - hashes.sums[:-SEED]) * hashes.back[: len(data) - SEED + 1]
    best = least(((seeds ^ (seeds >> np.uint64(29))) * BASE) >> np.uint64(PLACE_BITS), length - SEED + 1)
    first = np.flatnonzero(np.concatenate(([True], best[1:] != best[:-1])))
    last = np.concatenate((first[1:], [count])) - 1
    whole = hashes.of(first, last + length) + (last - first).astype("u8")
    return first, last, best[first], seeds[best[first]].view("i8"), whole.view("i8")


def cells(data: bytes, first: np.ndarray, last: np.ndarray, seed_at: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """For every cell of the given zones: the zone's number, first and last start, hashes of what its strings share and of its whole text.

    Both hashes include the cell's number from the seed.
    """
    nearest, furthest = (seed_at - last) // CELL, (seed_at - first) // CELL
    many = furthest - nearest + 1
    zone = np.repeat(np.arange(len(first)), many)
    number = np.arange(len(zone)) - np.repeat(np.cumsum(many) - many, many) + nearest[zone]
    end = seed_at[zone] - CELL * number
    start = end - CELL + 1
    low, high = np.maximum(start, first[zone]), np.minimum(end, last[zone])
    hashes, salt = Hashes(data), number.astype("u8") * INVERSE
    common = hashes.of(end, start + length) + salt
    whole = hashes.of(low, high + length) + salt + (high - low).astype("u8")
    return zone, low, high, common.view("i8"), whole.view("i8")


def least(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the least value, the first of equals, in every window of ``width`` values."""
    count = len(values) - width + 1
    if len(values) >= 1 << PLACE_BITS:
        return np.lib.stride_tricks.sliding_window_view(values, width).argmin(axis=1) + np.arange(count)
    # With their places behind them, values can't tie. A window is the end of one block and the start of the next.
    placed = (values << np.uint64(PLACE_BITS)) | np.arange(len(values), dtype="u8")
    blocks = np.concatenate((placed, np.full(-len(values) % width, ~np.uint64(0)))).reshape(-1, width)
    ends = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = np.minimum.accumulate(blocks, axis=1).ravel()
    return (np.minimum(ends[:count], starts[width - 1 : width - 1 + count]) & np.uint64((1 << PLACE_BITS) - 1)).astype("i8")


def shared(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of ``a`` and ``b``, of which ``known`` bytes are known."""
    low, high = known, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def front_coded(strings: list[bytes]) -> tuple[list[int], bytes]:
    """For sorted strings of one length: what each shares with the one before, and all other bytes."""
    common = [0] + [shared(a, b, 0) for a, b in zip(strings, strings[1:])]
    return common, b"".join(s[n:] for s, n in zip(strings, common))


def merged(runs: list[tuple[list[int], bytes]], length: int):
    """Yields (shared with the last one, run, place in the run) of front-coded runs in sorted order."""

    def items(run: int):
        text, at = b"", 0
        for place, common in enumerate(runs[run][0]):
            text = text[:common] + runs[run][1][at : at + length - common]
            at += length - common
            yield [common, text, run, place]
        while True:
            yield [-1, b"", run, -1]  # an exhausted run loses to all others

    def match(a, b):
        """Winner and loser. Sharing more with the last winner means being nearer to it."""
        if a[0] == b[0] >= 0:
            common = shared(a[1], b[1], a[0])
            if a[1][common:] > b[1][common:]:
                a, b = b, a
            b[0] = common
        elif a[0] < b[0]:
            a, b = b, a
        return a, b

    leaves = [items(run) for run in range(len(runs))]
    size = len(leaves)
    tree: list = [None] * size + [next(leaf) for leaf in leaves]
    winners = tree[:]
    for node in range(size - 1, 0, -1):
        winners[node], tree[node] = match(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else tree[1]
    while best[0] >= 0:
        yield best[0], best[2], best[3]
        node, best = size + best[2], next(leaves[best[2]])
        while node > 1:
            node //= 2
            best, tree[node] = match(best, tree[node])


def _sorted_runs(length: int, borders: list[bytes]):
    """Turns zones with cells of candidate starts into front-coded runs, one row per run and range."""

    def pack(strings):
        run, ranges = uuid.uuid4().hex, np.searchsorted(np.array(borders, object), [s[0] for s in strings], "right") if borders else np.zeros(len(strings), int)
        for part in np.unique(ranges):
            own = [s for s, r in zip(strings, ranges) if r == part]
            starts = [i for i, s in enumerate(own) if not i or s[0] != own[i - 1][0]]
            common, rest = front_coded([own[i][0] for i in starts])
            yield int(part), run, common, rest, starts, [s[1] for s in own], [s[2] for s in own]

    def make(batches):
        held = []
        for batch in batches:
            for doc_id, zone, data, own in zip(batch["doc_id"], batch["zone"], batch["data"], batch["cells"]):
                held += [(data[at - zone : at - zone + length], doc_id, at) for c in own for at in range(c["first"], c["last"] + 1)]
                if len(held) >= RUN_STRINGS:
                    yield pd.DataFrame(list(pack(sorted(held))), columns=COLUMNS)
                    held = []
        if held:
            yield pd.DataFrame(list(pack(sorted(held))), columns=COLUMNS)

    return make


COLUMNS = ["part", "run", "common", "rest", "firsts", "docs", "starts"]
RUNS = "part int, run string, common array<int>, rest binary, firsts array<int>, docs array<long>, starts array<int>"


def _judged(stretches: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Of stretches of starts with the hashes ``seed`` and ``whole``: those whose whole text occurs twice, and
    one of every different text around a seed that has several."""
    # Saved counts are joined by a shuffle of their own, in which Spark can split a frequent seed.
    twice = saved(stretches.groupBy("seed").count().where("count > 1").select("seed"), f"repeated-seeds-of-{name}")
    likely = saved(stretches.join(twice, "seed", "left_semi"), f"likely-{name}")
    place = F.struct(*[c for c in stretches.columns if c not in ("seed", "whole")])
    kinds = saved(likely.groupBy("seed", "whole").agg(F.count("*").alias("copies"), F.min(place).alias("one")), f"kinds-of-{name}")
    copied = likely.join(kinds.where("copies > 1").select("seed", "whole"), ["seed", "whole"], "left_semi")
    several = saved(kinds.groupBy("seed").count().where("count > 1").select("seed"), f"open-seeds-of-{name}")
    return copied.select("doc_id", "first", "last"), kinds.join(several, "seed", "left_semi").select("one.*")


def repeated_starts(docs: DataFrame, length: int = 200) -> DataFrame:
    """``doc_id`` and ``found``, the ranges of starts of all strings of ``length`` bytes that also start elsewhere."""

    def zoned(batches):
        for batch in batches:
            found = [zones(text.encode(), length) for text in batch["text"]]
            columns = dict(zip(("first", "last", "seed_at", "seed", "whole"), map(np.concatenate, zip(*found))))
            yield pd.DataFrame({"doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(f[0]) for f in found])} | columns)

    def cut_out(batches):
        for batch in batches:
            rows = []
            for doc_id, text, own in zip(batch["doc_id"], batch["text"], batch["zones"]):
                data = text.encode()
                rows += [(doc_id, z["first"], z["last"], z["seed_at"], data[z["first"] : z["last"] + length]) for z in own]
            yield pd.DataFrame(rows, columns=["doc_id", "zone", "last", "seed_at", "data"])

    def celled(batches):
        for batch in batches:
            begin = batch["zone"].to_numpy("i8")
            sizes = batch["data"].map(len).to_numpy("i8")
            move = np.cumsum(sizes) - sizes - begin  # from places in the document to places in the joined data
            last, seed_at = batch["last"].to_numpy("i8"), batch["seed_at"].to_numpy("i8")
            zone, low, high, common, whole = cells(b"".join(batch["data"]), begin + move, last + move, seed_at + move, length)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].to_numpy()[zone], "zone": begin[zone], "first": low - move[zone], "last": high - move[zone],
                "seed": common, "whole": whole,
            })

    plain = with_python(texts(docs))
    every = saved(plain.mapInPandas(zoned, "doc_id long, first int, last int, seed_at int, seed long, whole long"), "zones")
    copied, unclear = _judged(every, "zones")
    to_cut = unclear.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", "seed_at")).alias("zones"))
    excerpts = saved(plain.join(to_cut, "doc_id").mapInPandas(cut_out, "doc_id long, zone int, last int, seed_at int, data binary"), "zone-texts")
    parts = saved(excerpts.mapInPandas(celled, "doc_id long, zone int, first int, last int, seed long, whole long"), "cells")
    copied_cells, unclear = _judged(parts, "cells")
    copied = copied.unionByName(copied_cells)
    sortable = unclear.groupBy("doc_id", "zone").agg(F.collect_list(F.struct("first", "last")).alias("cells"))
    ready = saved(excerpts.select("doc_id", "zone", "data").join(sortable, ["doc_id", "zone"]), "cells-to-sort")
    heads = ready.sample(0.2, seed=7).limit(20_000).select(
        F.expr(f"substring(data, cells[0].first - zone + 1, {length})").alias("head")
    ).collect()
    sample = sorted(bytes(r["head"]) for r in heads)
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    borders = sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []
    runs = saved(ready.mapInPandas(_sorted_runs(length, borders), RUNS), "suffix-runs")

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        found, before = set(), None
        for common, run, place in merged(list(zip(part["common"], part["rest"])), length):
            if common == length:
                found |= {before, (run, place)}
            before = run, place
        names = part["run"].tolist()
        return pd.DataFrame([(int(part["part"].iloc[0]), names[r], p) for r, p in found], columns=["part", "run", "place"])

    again = runs.select("part", "run", "common", "rest").groupBy("part").applyInPandas(merge, "part int, run string, place int")
    marked = again.groupBy("part", "run").agg(F.collect_set("place").alias("places"))
    # A string found twice within its run needs no other run to be a repeat.
    ends = F.expr("transform(firsts, (f, i) -> coalesce(get(firsts, i + 1), size(docs)))")
    chosen = F.expr("filter(transform(firsts, (f, i) -> struct(f AS a, ends[i] AS b, i AS i)), "
                    "x -> x.b - x.a > 1 OR array_contains(coalesce(places, array()), x.i))")
    sorted_out = (
        runs.drop("common", "rest").join(marked, ["part", "run"], "left").withColumn("ends", ends)
        .select("docs", "starts", F.explode_outer(chosen).alias("x")).where("x IS NOT NULL")
        .select(F.explode(F.expr("transform(sequence(x.a, x.b - 1), i -> struct(docs[i] AS doc_id, starts[i] AS first, starts[i] AS last))")).alias("s"))
        .select("s.*")
    )
    return copied.unionByName(sorted_out).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("found"))


def without_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """What is left of every text: ``doc_id, kept`` (bytes), ``n_bytes, n_removed, n_spans``.

    Every byte covered by a string of ``length`` bytes that also starts elsewhere, in the
    same document or another, is removed; ``n_spans`` counts the removed stretches. Null and
    empty texts have no bytes. ``doc_id`` must be unique: rows that share one also share what
    is removed.
    """

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(text: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for data, own in zip(map(str.encode, text), found):
            change = np.zeros(len(data) + 1, "i8")
            if own is not None:
                np.add.at(change, [r["first"] for r in own], 1)
                np.add.at(change, [r["last"] + length for r in own], -1)
            gone = np.cumsum(change)[:-1] > 0
            kept = np.frombuffer(data, "u1")[~gone].tobytes()
            rows.append((kept, len(data), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum())))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    return texts(docs).join(repeated_starts(docs, length), "doc_id", "left").select("doc_id", cut("text", "found").alias("c")).select("doc_id", "c.*")
