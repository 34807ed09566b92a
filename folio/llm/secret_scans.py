"""Secrets in text: credentials in assignments, access keys, tokens and key files.

All rules are compiled into one automaton that reads each text once; see ``automaton``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.automaton import Automaton
from folio.llm.spans import SPANS
from folio.llm.tables import texts, with_python


@dataclass(frozen=True)
class SecretRule:
    """Matches are leftmost, longest and do not overlap within a kind.

    A match counts only if it has ``length`` characters and its last group, if it has
    groups, ``value_length``; a shorter one is dropped, and the search goes on behind it.
    Long repeats are stated here rather than in the pattern, where each would multiply the
    automaton's states; only ``hex``, which starts like ordinary words, counts in its pattern.
    What ``behind`` matches right after a match belongs to it; the automaton doesn't read it.
    """

    kind: str
    pattern: str
    length: int = 0
    value_length: int = 0
    behind: str = ""


# What follows the first line of a key file. Line breaks can be escaped or replaced by spaces, and
# lines quoted, indented or marked as comments. Up to the last line, all that can be in a key
# belongs to it. Without a last line, it is long runs of base64 and a shorter one that is no word.
KEY_GAP = r"""(?:\s|\\[nrt]|["',>#*|]|(?:Proc-Type|DEK-Info):\x20?[A-Za-z0-9,-]+)"""
KEY_BODY = (
    rf"(?:{KEY_GAP}|[A-Za-z0-9+/=])*+-----END\x20[A-Z\x20]*PRIVATE\x20KEY-----"
    rf"|(?:{KEY_GAP}*+[A-Za-z0-9+/]{{24,}}+={{0,2}})++"
    rf"(?:{KEY_GAP}++(?=[A-Za-z]*[0-9+/=]|[A-Za-z][a-z]*[A-Z])[A-Za-z0-9+/]++={{0,2}}(?![^\s\\\"',]))?"
)

RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", behind=KEY_BODY),
    SecretRule("code_host", r"gh[opsu]_[A-Za-z0-9]+", length=34),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]+", length=20),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", length=40),
)
BASE_KINDS = ("assign", "access", "hex")


@cache
def _compiled(rules: tuple[SecretRule, ...]) -> tuple[Automaton, dict[str, Automaton]]:
    patterns = {r.kind: r.pattern for r in rules}
    return Automaton(patterns, backwards=True), {k: Automaton({k: p}) for k, p in patterns.items()}


def find_secrets(text: str, rules: tuple[SecretRule, ...] = RULES) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, in code points, by start and then by rule."""
    data = (text or "").encode()
    every, single = _compiled(rules)
    starts = every.starts(data)
    if not starts:
        return []
    order = {r.kind: i for i, r in enumerate(rules)}
    behind = dict.fromkeys(order, 0)
    found = []
    for at, kinds in starts:
        for kind in kinds:
            if at < behind[kind]:
                continue
            end = single[kind].extent(data, at)
            rule = rules[order[kind]]
            value = re.fullmatch(rule.pattern.encode(), data[at:end]).groups()[-1:] if rule.value_length else ()
            if rule.behind and (more := re.compile(rule.behind.encode()).match(data, end)):
                end = more.end()
            behind[kind] = end
            if end - at >= rule.length and all(len(v) >= rule.value_length for v in value):
                found.append((at, order[kind], end))
    if len(data) == len(text):
        return [(rules[k].kind, start, end) for start, k, end in sorted(found)]
    return [(rules[k].kind, len(data[:start].decode()), len(data[:end].decode())) for start, k, end in sorted(found)]


def secret_spans(text: Column, rules: tuple[SecretRule, ...] = RULES) -> Column:
    """Spans of secrets in a text column, as an array of (kind, start, end); none for null."""

    @F.pandas_udf(SPANS)
    def spans(batch: pd.Series) -> pd.Series:
        return pd.Series([
            [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t, rules)] for t in batch.fillna("")
        ])

    return spans(text)


def secret_scan(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` for every row of ``docs``.

    A null or empty text has no spans; repeated rows give repeated results.
    """
    return with_python(texts(docs)).select("doc_id", secret_spans(F.col("text"), rules).alias("spans"))
