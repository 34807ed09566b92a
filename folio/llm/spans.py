"""Spans of a text: arrays of (kind, start, end), in code points, the end exclusive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string, start:int, end:int>>"
BLOCK = 1024  # characters
GROUP = 128  # array elements


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def running(numbers: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """``merge`` of 0 and the elements up to each one, for an array of integers from 0 up that isn't empty.

    An aggregate copies what it has gathered for every element. So that long arrays don't take
    time by the square of their length, they are merged in groups.
    """

    def along(items: Column, start: Column, value: Callable[[Column], Column]) -> Column:
        return F.aggregate(items, F.array(start), lambda a, x: F.concat(a, F.array(merge(F.element_at(a, -1), value(x)))))

    def by_group(groups: Column) -> Column:
        before = along(groups, F.lit(0), lambda own: F.aggregate(own, F.lit(0), lambda a, x: merge(a, x)))
        return F.flatten(F.zip_with(groups, before, lambda own, start: F.when(
            own.isNotNull(), F.slice(along(own, start, lambda x: x), 2, GROUP)
        ).otherwise(F.array().cast("array<int>"))))

    return once(numbers, lambda every: once(F.transform(
        F.sequence(F.lit(0), F.floor((F.size(every) - 1) / GROUP).cast("int")), lambda k: F.slice(every, k * GROUP + 1, GROUP)
    ), by_group))


def with_blocks(text: Column, use: Callable[[Column], Column]) -> Column:
    """``use(blocks)``, for ``cut`` to take parts from.

    A part of a text is found by counting characters from its start, which takes long for very
    many parts of a long text. So the text is first cut into blocks of one length.
    """
    return once(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)), use)


def cut(blocks: Column, start: Column, length: Column) -> Column:
    """``length`` characters of a text in blocks, from ``start`` (0 is the first)."""
    first = F.floor(start / BLOCK).cast("int")
    own = F.slice(blocks, first + 1, F.floor((start + length) / BLOCK).cast("int") - first + 1)
    return F.substring(F.array_join(own, ""), start % BLOCK + 1, length)


def _replaced(text: Column, spans: Column, part: Callable[[Column, Column, Column], Column]) -> Column:
    """``text`` put together from ``part(blocks, span, done)`` for every span, by place, and the rest after the last.

    ``done`` is where the spans before it have ended.
    """

    def parts(ordered: Column) -> Column:
        done = F.concat(F.array(F.lit(0)), running(F.transform(ordered, lambda s: s["end"]), F.greatest))
        # The last place has no span: what follows it is the rest of the text.
        return with_blocks(text, lambda blocks: F.zip_with(ordered, done, lambda s, at: F.when(
            s.isNull(), F.substring(text, at + 1, F.length(text))
        ).otherwise(part(blocks, s, at))))

    ordered = F.array_sort(spans, lambda a, b: a["start"] - b["start"])
    return F.when(F.size(spans) > 0, F.array_join(once(ordered, parts), "")).otherwise(text)


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets.

    Overlapping spans are replaced together, under the kind that starts first.
    """
    return _replaced(text, spans, lambda blocks, s, at: F.when(
        s["start"] >= at, F.concat(cut(blocks, at, s["start"] - at), F.lit("<"), s["kind"], F.lit(">"))
    ).otherwise(""))


def blanked(text: Column, spans: Column) -> Column:
    """``text`` with a space for every character of a span, so that all else keeps its place."""
    return _replaced(text, spans, lambda blocks, s, at: F.concat(
        F.when(s["start"] > at, cut(blocks, at, s["start"] - at)).otherwise(""),
        F.repeat(F.lit(" "), F.greatest(s["end"] - F.greatest(s["start"], at), F.lit(0))),
    ))
