"""Repeated byte strings against brute force."""

import random
from collections import Counter

from folio.llm.repeated_strings import front_coded, merged, without_repeated_strings


def test_merge_keeps_order_and_shared_lengths():
    rng = random.Random(1)
    for _ in range(200):
        runs = [sorted({bytes(rng.choices(b"ab", k=5)) for _ in range(rng.randint(1, 12))}) for _ in range(rng.randint(1, 7))]
        got = list(merged([front_coded(run) for run in runs], 5))
        strings = [runs[run][place] for _, run, place in got]
        assert strings == sorted(s for run in runs for s in run)
        shared = [next((i for i in range(5) if a[i] != b[i]), 5) for a, b in zip(strings, strings[1:])]
        assert [common for common, _, _ in got][1:] == shared


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    often = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    rows = []
    for d in data:
        gone = {i + k for i in range(len(d) - length + 1) if often[d[i : i + length]] > 1 for k in range(length)}
        rows.append((bytes(b for i, b in enumerate(d) if i not in gone), len(d), len(gone), sum(i - 1 not in gone for i in gone)))
    return rows


def test_every_repeated_byte_goes(spark, no_docs):
    rng = random.Random(2)
    made = lambda n: "".join(rng.choices("abcdé ", k=n))
    passages = [made(n) for n in (60, 150, 210, 300)]
    texts = [made(rng.randint(0, 200)) + rng.choice(passages)[rng.randint(0, 40) :] + made(rng.randint(0, 150)) for _ in range(40)]
    texts += [None, "", "ab" * 300, texts[0], texts[0], "x" * 199, "x" * 99]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for length in (100, 200):
        rows = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in without_repeated_strings(docs, length).collect()}
        assert rows == dict(enumerate(plain(texts, length)))
    assert without_repeated_strings(no_docs).collect() == []
