"""Fill-in-the-middle training texts: a middle is cut out and moved behind what surrounds it.

A text falls into a prefix, a middle and a suffix at two places drawn from the hash of its
id, so that every run cuts alike. Places are found in its UTF-8 bytes, where searching is
fast, while users count characters. ``WideCharacters`` converts between the two. It lists only
the characters that take more than one byte, with the bytes that they add up to; between two
of them a place differs by a constant, so a text without any needs no index at all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.tables import with_python

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
LETTER = np.isin(np.arange(256), [*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"])
CUT = "text string, form string, n long, prefix_chars long, middle_chars long"


class WideCharacters:
    """Converts places in a text between UTF-8 bytes and code points."""

    def __init__(self, data: np.ndarray):
        self.at_byte = np.flatnonzero(data >= 0xC0)
        first = data[self.at_byte]
        extra = 1 + (first >= 0xE0).astype(np.int64) + (first >= 0xF0)
        self.excess = np.concatenate(([0], np.cumsum(extra)))
        self.at_char = self.at_byte - self.excess[:-1]

    def chars(self, byte: int) -> int:
        return int(byte - self.excess[np.searchsorted(self.at_byte, byte)])

    def bytes(self, char: int) -> int:
        return int(char + self.excess[np.searchsorted(self.at_char, char)])


def cut_text(text: str, draws: tuple[int, int, int, int], units: str, plain: int, suffix_first: int) -> tuple:
    """The rearranged text, its form, its number of units, and the prefix's and the middle's code points."""
    data = text.encode()
    array = np.frombuffer(data, np.uint8)
    wide = WideCharacters(array)
    if units == "words":  # a run of letters, or any other character
        letter = LETTER[array]
        starts = np.flatnonzero(((array & 0xC0) != 0x80) & ~(letter & np.concatenate(([False], letter[:-1]))))
        n = len(starts)
        place = lambda unit: int(starts[unit]) if unit < n else len(data)
    else:
        n = wide.chars(len(data))
        place = wide.bytes
    if not text or draws[2] % 100 >= plain or any(mark in text for mark in MARKS):
        return text, "plain", n, None, None
    first, last = (place(unit) for unit in sorted(draw % (n + 1) for draw in draws[:2]))
    prefix, middle, suffix = data[:first].decode(), data[first:last].decode(), data[last:].decode()
    form = "spm" if draws[3] % 100 < suffix_first else "psm"
    around = (SUFFIX, suffix, PREFIX, prefix) if form == "spm" else (PREFIX, prefix, SUFFIX, suffix)
    chars = wide.chars(first)
    return "".join((*around, MIDDLE, middle)), form, n, chars, wide.chars(last) - chars


def fill_in_middle(
    docs: DataFrame, units: str = "words", share: int = 90, suffix_first: int = 20, seed: int = 1
) -> DataFrame:
    """``doc_id``, the rearranged ``text``, ``form``, ``n``, ``prefix_chars`` and ``middle_chars`` for every row.

    ``share`` percent of the texts are cut, between ``words`` (a run of letters A-Z and a-z, or
    any other character, is one unit) or between ``characters``; ``n`` counts these units. Form
    ``psm`` puts the prefix first; form ``spm``, for ``suffix_first`` percent of the cut texts,
    the suffix. All other texts, empty ones and texts that hold a mark stay as they are, as
    ``plain``, without lengths. A null text counts as empty, a null id as an empty one.
    Rows with equal ids and texts give equal rows; an empty table gives an empty result.
    """
    if units not in ("words", "characters"):
        raise ValueError(f"units are words or characters, not {units!r}")

    @F.pandas_udf(CUT)
    def cut(text: pd.Series, key: pd.Series) -> pd.DataFrame:
        rows = [
            cut_text(t, tuple(int(k[at : at + 8], 16) for at in (0, 8, 16, 24)), units, share, suffix_first)
            for t, k in zip(text, key)
        ]
        made = pd.DataFrame(rows, columns=["text", "form", "n", "prefix_chars", "middle_chars"])
        return made.astype({"n": "int64", "prefix_chars": "Int64", "middle_chars": "Int64"})

    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = with_python(docs).select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key"))
    return rows.select("doc_id", cut("text", "key").alias("cut")).select("doc_id", "cut.*")


def restored(text: Column, form: Column) -> Column:
    """The text as it was before ``fill_in_middle`` rearranged it."""
    parts = F.split(text, "<[PSM]>", -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(text)
    )
