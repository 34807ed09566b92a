"""Rule-based quality filter, run as a short-circuit cascade.

Each rule is a Spark expression that is true for text to reject. A bounded sample of the
corpus tells how long each rule takes and how much it rejects; the rules then run in the
order that rejects most per second, and a document rejected by one rule is not tested by
the next. The order changes the cost only: a document is kept if no rule rejects it.
"""

from __future__ import annotations

import time
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.tables import WORD_BREAK
from folio.session import materialize

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """Rejects a document where the SQL condition ``rejects`` is true; null counts as false."""

    name: str
    rejects: str


# Scripts that put no space between words: Chinese, Japanese, Thai, Lao, Khmer, Burmese, Tibetan.
UNSPACED = "".join(rf"\p{{Is{name}}}" for name in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar", "Tibetan"))

# Thresholds on shares rather than counts, which ordinary prose of any language keeps well clear of.
RULES = (
    Rule("too_few_words", "n_words < 10"),
    Rule("repeated_phrases", "100 * n_repeat_words > 20 * n_words"),
    Rule("repeated_lines", r"2 * n_dup_lines > size(split(text, '\n', -1))"),
    Rule("symbols", "10 * n_symbols > 3 * n_words"),
    Rule("odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"
         rf" AND 3 * length(regexp_replace(text, r'[^{UNSPACED}]+', '')) < word_chars"),
    Rule("capitals", r"2 * length(regexp_replace(text, r'\P{Lu}+', '')) > word_chars"),
    Rule("few_letters", r"2 * length(regexp_replace(text, r'[^\p{L}\p{M}]+', '')) < word_chars"),
)


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts of its ``text`` that the rules read.

    ``n_words``; ``word_chars``: code points in words; ``n_symbols``: characters of
    ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an earlier line;
    ``n_repeat_words``: words in five-word windows that occur twice or more in the text,
    compared by their 64-bit hash. A null or blank text has zeros everywhere.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    return (
        docs.withColumns({"words": F.array_remove(F.split(text, WORD_BREAK, -1), ""), "lines": lines})
        .withColumn("windows", F.when(F.size("words") >= 5, F.transform(
            F.sequence(F.lit(1), F.size("words") - 4), lambda i: F.xxhash64(F.slice("words", i, 5)),
        )))
        # Only a text with a repeated window pays for the sort that puts equal windows side by side.
        .withColumn("ranked", F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ))
        .withColumn("again", F.sort_array(F.expr(
            "transform(filter(ranked, (x, k) -> x.h <=> get(ranked, k - 1).h OR x.h <=> get(ranked, k + 1).h), x -> x.i)"
        )))
        .withColumns({
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            # Each repeated window covers up to five words that the one before it does not.
            "n_repeat_words": F.coalesce(F.expr(
                "aggregate(again, struct(0L AS n, -5 AS last), "
                "(a, i) -> struct(a.n + least(5, i - a.last) AS n, i AS last), a -> a.n)"
            ), F.lit(0)).cast("long"),
        })
        .drop("words", "lines", "windows", "ranked", "again")
    )


def order_rules(docs: DataFrame, rules=RULES, sample_rows: int = 1000, repeats: int = 2) -> list[Rule]:
    """``rules`` in the order that rejects most documents per second of work.

    Both figures come from at most ``sample_rows`` random rows of ``docs``, which alone are
    measured for it. A rule's rejections count only documents that the rules before it let
    through. Without rows the given order stays.
    """
    total = docs.count()
    if not total:
        return list(rules)
    sample = materialize(measured(materialize(docs.sample(min(1.0, 2 * sample_rows / total), seed=7).limit(sample_rows))))

    def seconds(condition: str) -> float:
        started = time.perf_counter()
        sample.agg(F.count_if(F.expr(condition))).collect()
        return time.perf_counter() - started

    idle = min(seconds("true") for _ in range(repeats + 1))
    cost = {r.name: max(1e-4, min(seconds(r.rejects) for _ in range(repeats)) - idle) for r in rules}
    failed = F.array_compact(F.array(*(F.when(F.expr(r.rejects), F.lit(r.name)) for r in rules)))
    left = Counter({frozenset(row.failed): row["count"] for row in sample.groupBy(failed.alias("failed")).count().collect()})
    ordered, rest = [], list(rules)
    while rest:
        best = max(rest, key=lambda r: sum(n for names, n in left.items() if r.name in names) / cost[r.name])
        ordered.append(best)
        rest.remove(best)
        left = Counter({names: n for names, n in left.items() if best.name not in names})
    return ordered


def judged(docs: DataFrame, ordered) -> DataFrame:
    """``docs`` with ``rejected_by``, the first rule that rejects each row, and ``kept``."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(ordered):
        verdict = F.when(F.expr(rule.rejects), F.lit(rule.name)).otherwise(verdict)
    return docs.withColumn("rejected_by", verdict).withColumn("kept", F.col("rejected_by").isNull())


def quality_rules(docs: DataFrame, rules=RULES, sample_rows: int = 1000) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its counts, ``rejected_by`` and ``kept``.

    Other columns of ``docs`` are left out. A null or empty text has no words and is
    rejected; an empty table gives an empty result; repeated rows are judged alike.
    """
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return judged(measured(own), order_rules(own, rules, sample_rows)).drop("text")
