"""Fill-in-the-middle texts against a plain reading of their definition."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from folio.llm.fill_in_middle import WideCharacters, fill_in_middle, restored
from tests.llm.conftest import ODD_TEXTS


def plainly(doc_id, text, unit):
    text = text or ""
    parts = re.findall(unit, text, re.S)
    key = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    draws = [int(key[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(parts), "plain", None, None, text
    a, b = sorted(d % (len(parts) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(p) for p in (parts[:a], parts[a:b], parts[b:]))
    if draws[3] % 100 < 20:
        return len(parts), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(parts), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("units, unit", [("words", "[A-Za-z]+|[^A-Za-z]"), ("characters", ".")])
def test_equals_a_plain_reading(spark, units, unit):
    rng = random.Random(3)
    made = ["".join(rng.choices(["ab", "é", "中", "𝒳", " ", "\n", "<", "P", ">", "S>", "x", "<M", "\0"], k=rng.randint(0, 30))) for _ in range(600)]
    texts = ODD_TEXTS + made
    docs = spark.createDataFrame([(i, t, "?") for i, t in enumerate(texts)], "doc_id long, text string, form string")
    rows = fill_in_middle(docs, units).withColumn("before", restored(F.col("text"), F.col("form"))).collect()
    got = {r.doc_id: (r.n, r.form, r.prefix_chars, r.middle_chars, r.text) for r in rows}
    assert got == {i: plainly(i, t, unit) for i, t in enumerate(texts)}
    assert {r.doc_id: r.before for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_places_convert_both_ways():
    for text in ("", "plain", "é", "a中b𝒳c", "ééé中", "𝒳"):
        wide = WideCharacters(np.frombuffer(text.encode(), np.uint8))
        for char in range(len(text) + 1):
            byte = len(text[:char].encode())
            assert (wide.chars(byte), wide.bytes(char)) == (char, byte)


def test_null_ids_repeated_rows_and_an_empty_table(odd_docs, no_docs):
    rows = fill_in_middle(odd_docs).collect()
    assert len(rows) == len(ODD_TEXTS) + 1 and len({tuple(r) for r in rows}) == len(ODD_TEXTS)
    assert fill_in_middle(odd_docs.withColumn("doc_id", F.lit(None).cast("long"))).count() == len(rows)
    assert fill_in_middle(no_docs).collect() == []
