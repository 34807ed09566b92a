"""Redaction against a plain version, on random texts and overlapping spans."""

import random

from pyspark.sql import functions as F

from folio.llm.spans import SPANS, redacted


def plainly(text, spans):
    done, at = "", 0
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        if start >= at:
            done += f"{text[at:start]}<{kind}>"
        at = max(at, end)
    return done + text[at:]


def test_redaction_equals_a_plain_version(spark):
    rng, rows = random.Random(3), []
    for _ in range(200):
        n = rng.choice([0, 5, 50, 1024, 2048, 5000])
        text = "".join(rng.choices("aé中😀 \n", k=n))
        starts = [rng.randrange(n) for _ in range(rng.choice([0, 1, 3, 200, 400]))] if n else []
        spans = [("k", at, min(n, at + rng.randint(1, 9))) for at in starts]
        rows.append((text, spans, plainly(text, spans)))
    made = spark.createDataFrame(rows, f"text string, spans {SPANS}, expected string")
    assert made.where(~redacted(F.col("text"), F.col("spans")).eqNullSafe(F.col("expected"))).count() == 0
