"""Packing of tokenised documents into fixed-length training sequences.

Documents are cut only where they exceed a sequence. Pieces longer than a third of a
sequence are paired, at most two to a sequence, each with the largest piece that still
fits; shorter pieces then fill the tightest remaining gap.

A plan needs only how many pieces there are of each length, so it is made from a table of
at most ``capacity`` counts, whatever the size of the corpus. It says for a range of the
pieces of one length, counted in a fixed order, into which run of sequences they go. The
pieces are then placed in parallel by their rank among pieces of their length.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.tables import saved, texts, with_python

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
# Python splits words at these control characters, the tokenizer does not.
NOT_SPACE = re.compile("[\x1c-\x1f]")
# Latin letters whose lower case is one letter, and ASCII marks other than apostrophes behind them.
WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
# Byte-level vocabularies write each byte as a printable character: itself, or one from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
CACHED_WORDS = 500_000


class WordTokens(dict):
    """Token ids of white-space separated words, as little-endian unsigned 32-bit bytes.

    For tokenizers that never join text across white space. Corpora repeat their words, so
    most are looked up; an unseen one is tokenised by the tokenizer's own steps.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.parts: dict[str, bytes] = {}
        self.written = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]

    def __missing__(self, word: str) -> bytes:
        plain = WORD.fullmatch(word)
        if plain:  # letters and the marks behind them are tokenised apart
            ids = b"".join([self._part(part) for part in (plain[1].lower(), plain[2]) if part])
        else:
            ids = self.whole(word)
        self[word] = ids
        return ids

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            spelt = part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            ids = self.parts[part] = b"".join([self.written[t.id] for t in self.model.tokenize(spelt)])
        return ids

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def of(self, text: str) -> bytes:
        if NOT_SPACE.search(text):
            return self.whole(text)
        for known in (self, self.parts):
            if len(known) > CACHED_WORDS:
                known.clear()
        return b"".join(map(self.__getitem__, text.split()))


@cache
def word_tokens(path: str) -> WordTokens:
    """One table of words per Python worker, kept from task to task."""
    return WordTokens(path)


def pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece of every document: ``doc_id, piece, start, length, ids_crc32``.

    A document's ids are its text's and then ``end_id``, so that an empty or null text has
    one piece of length 1.
    """

    def cut(batches):
        tokens, width, end = word_tokens(tokenizer), 4 * capacity, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = tokens.of(text) + end
                rows += [
                    (doc_id, at // width, at // 4, len(part := ids[at : at + width]) // 4, zlib.crc32(part))
                    for at in range(0, len(ids), width)
                ]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return with_python(texts(docs)).mapInPandas(cut, PIECES)


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Places ``counts[length]`` pieces of each length: (length, first rank, first sequence, offset).

    Each entry holds for the ranks up to the next entry of its length; they go into
    consecutive sequences, one each.
    """
    left, done, entries, sequences = dict(counts), dict.fromkeys(counts, 0), [], 0
    gaps: dict[int, list[tuple[int, int]]] = {}  # room left: runs of sequences (first, how many)
    sizes: list[int] = []  # rooms that gaps has, ascending

    def put(length: int, first: int, many: int, offset: int) -> None:
        entries.append((length, done[length], first, offset))
        done[length] += many
        left[length] -= many
        if not left[length]:
            del left[length]

    def open_gap(room: int, first: int, many: int) -> None:
        if room and many:
            if room not in gaps:
                gaps[room] = []
                insort(sizes, room)
            gaps[room].append((first, many))

    large = sorted(n for n in counts if 3 * n > capacity)
    for length in reversed(large):
        while length in left:
            fits = [n for n in large[: bisect_left(large, capacity - length + 1)] if n in left]
            partner = fits[-1] if fits else 0
            many = left[length]
            if partner == length:
                many //= 2
            elif partner:
                many = min(many, left[partner])
            if not many:  # the last of its length, with none left to pair it with but itself
                partner, many = (fits[-2] if len(fits) > 1 else 0), 1
            put(length, sequences, many, 0)
            if partner:
                put(partner, sequences, many, length)
            open_gap(capacity - length - partner, sequences, many)
            sequences += many
    for length in sorted(left, reverse=True):
        while length in left:
            at = bisect_left(sizes, length)
            if at == len(sizes):  # no gap is large enough: open as many sequences as these pieces fill
                many = -(-left[length] // (capacity // length))
                open_gap(capacity, sequences, many)
                sequences += many
                continue
            room = sizes[at]
            first, many = gaps[room].pop()
            used = min(many, left[length])
            if used < many:
                gaps[room].append((first + used, many - used))
            if not gaps[room]:
                del gaps[room]
                sizes.pop(at)
            put(length, first, used, capacity - room)
            open_gap(room - length, first, used)
    return entries


def best_fit_packing(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048, end_id: int = 0, rank_groups: int = 1024
) -> DataFrame:
    """Every piece of ``docs`` with its ``sequence_id`` and its ``offset`` in that sequence.

    ``tokenizer`` is the path of a tokenizer file whose tokens never span white space; by
    default ``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``. Ranks are
    counted within ``rank_groups`` groups of each length, so that no task holds all pieces
    of a common length. Repeated rows are packed as often as they occur.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    cut = saved(pieces(docs, path, capacity, end_id), "pieces").withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(rank_groups))
    )
    counts = cut.groupBy("length", "part").agg(F.count("*").alias("many"))
    totals = {r.length: r.many for r in counts.groupBy("length").agg(F.sum("many").alias("many")).collect()}
    entries = np.array(sorted(plan(totals, capacity)), "int64").reshape(-1, 4)
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(entries)
    before = counts.select("length", "part", (
        F.sum("many").over(Window.partitionBy("length").orderBy("part")) - F.col("many")
    ).alias("before"))
    ranked = cut.withColumn(
        "rank", F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")) - 1
    ).join(before, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        table = shared.value
        span = np.int64(1) << 40
        at = np.searchsorted(table[:, 0] * span + table[:, 1], length.to_numpy() * span + rank.to_numpy(), "right") - 1
        return pd.DataFrame({
            "sequence_id": table[at, 2] + rank.to_numpy() - table[at, 1], "offset": table[at, 3],
        })

    return ranked.select(
        "doc_id", "piece", "start", "length", "ids_crc32", place("length", "rank").alias("to")
    ).select("doc_id", "piece", "start", "length", "ids_crc32", "to.*")
