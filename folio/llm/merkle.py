"""A Merkle tree over a dataset, kept as an append-only log, and the proof of every row.

The rows of each tree are leaves in a fixed order. Every two consecutive nodes of a level are
hashed into one of the next, a last one alone, until one is left; the trees' roots then form
one more tree, whose root stands for the whole dataset.

Leaves are dealt in segments of ``SEGMENT`` consecutive ones. A builder goes through one
segment and appends each node to the segment's log as soon as it is complete: a leaf, then
every parent that ends with it. This order is the tree's postorder, and it places nodes by a
formula: all nodes before leaf ``i`` number ``2 * i - ones(i)``, ``ones`` being the set bits,
and a parent ``h`` levels up follows its last leaf by ``h``. Siblings are thus read straight
from the log, without links between nodes. The segments' roots are the leaves of the next
tier, so no task ever holds more than one segment, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.llm.tables import saved, with_python

HEIGHT = 12
SEGMENT = 1 << HEIGHT
DIGEST = 64  # characters of a digest in hexadecimal
STEPS = np.frombuffer(b"-lr", "S1")  # no sibling, one on the left, one on the right


def leaf_digest(*values: Column) -> Column:
    """The hash of a row: each value as its UTF-8 length, a colon and itself, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    )), 256)


def log_place(last_leaf: np.ndarray, height: int) -> np.ndarray:
    """Where the log has the node of ``height`` whose last leaf is ``last_leaf``."""
    return 2 * last_leaf - np.bitwise_count(last_leaf).astype(np.int64) + height


def append_log(leaves: list[str], height: int) -> list[str]:
    """All nodes over ``leaves``, up to ``height`` levels above them, in the order in which they are complete."""
    log, waiting = [], [None] * (height + 1)  # for each level, a left node whose right sibling is still to come
    for i, node in enumerate(leaves):
        log.append(node)
        for level in range(height):
            left, waiting[level] = waiting[level], None
            if left is None and i + 1 < len(leaves):
                waiting[level] = node
                break
            node = sha256(((left or "") + node).encode()).hexdigest()
            log.append(node)
    return log


def siblings_in_log(n: int, height: int) -> tuple[np.ndarray, np.ndarray]:
    """For every one of ``n`` leaves and every level, the step to take and the log place of the sibling."""
    leaf = np.arange(n)
    steps, places = np.zeros((n, height), np.int64), np.zeros((n, height), np.int64)
    for level in range(height):
        sibling = (leaf >> level) ^ 1
        there = sibling << level < n
        steps[:, level] = np.where(there, 1 + (sibling & 1), 0)
        places[:, level] = np.where(there, log_place(np.minimum((sibling + 1) << level, n) - 1, level), 0)
    return steps, places


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``number``, their place from 0 in the order of the named columns, without a global sort in one task."""
    dealt = saved(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row_id", F.monotonically_increasing_id()), "ordered"
    )
    part = F.shiftright("row_id", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(part.alias("part")).agg(F.count("*").alias("size"))  # a row for each task of the sort
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    number = F.col("start") + F.col("row_id").bitwiseAND(F.lit((1 << 33) - 1))
    return dealt.withColumn("part", part).join(F.broadcast(starts), "part").withColumn("number", number).drop("part", "start", "row_id")


def _built(leaves: DataFrame) -> DataFrame:
    """The segments over ``leaves`` (``tree, place, size, leaf, row``): their log, root and leaves' rows."""

    def build(segment: pa.Table) -> pa.Table:
        segment = segment.sort_by("place").combine_chunks()
        first, size = segment["place"][0].as_py(), segment["size"][0].as_py()
        height = HEIGHT if size > SEGMENT else (size - 1).bit_length()
        log = append_log(segment["leaf"].to_pylist(), height)
        rows = segment["row"].combine_chunks()
        return pa.table({
            "tree": segment["tree"][:1], "segment": [first // SEGMENT], "segments": [-(-size // SEGMENT)],
            "height": [height], "root": [log[-1]], "log": ["".join(log)],
            "rows": pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
        })

    schema = T.StructType.fromDDL("tree long, segment long, segments long, height long, root string, log string")
    schema = schema.add("rows", T.ArrayType(leaves.schema["row"].dataType))
    return saved(leaves.groupBy("tree", F.expr(f"place div {SEGMENT}")).applyInArrow(build, schema), "segments")


def _proved(segments: DataFrame) -> DataFrame:
    """Each leaf's row with its digest and its path: own siblings first, then those of its segment."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                yield proofs(batch.slice(at, 1))

    def proofs(segment: pa.RecordBatch) -> pa.RecordBatch:
        one = {name: segment[name][0].as_py() for name in ("height", "log", "steps", "siblings", "subroot", "root")}
        rows = segment["rows"].flatten()
        n = len(rows)
        log = np.frombuffer(one["log"].encode(), f"S{DIGEST}")
        steps, places = siblings_in_log(n, one["height"])
        above = np.frombuffer(one["siblings"].encode(), f"S{DIGEST}")
        named = np.hstack([STEPS[steps], np.tile(np.frombuffer(one["steps"].encode(), "S1"), (n, 1))])
        path = np.hstack([log[places], np.tile(above, (n, 1))])
        used = np.hstack([steps > 0, np.ones((n, len(above)), bool)])
        return pa.record_batch({
            "row": rows,
            "leaf": _strings(log[log_place(np.arange(n), 0)], np.ones(n, np.int64)),
            "steps": _strings(named.ravel(), np.full(n, named.shape[1])),
            "siblings": _strings(path[used], used.sum(axis=1)),
            "subroot": pa.repeat(pa.scalar(one["subroot"], pa.string()), n),
            "root": pa.repeat(one["root"], n),
        })

    schema = T.StructType([T.StructField("row", segments.schema["rows"].dataType.elementType)])
    for name in ("leaf", "steps", "siblings", "subroot", "root"):
        schema = schema.add(name, "string")
    return segments.mapInArrow(extract, schema)


def _strings(pieces: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Strings that join the given numbers of consecutive pieces, which are all of one length."""
    ends = np.concatenate(([0], np.cumsum(counts))) * pieces.dtype.itemsize
    data = np.ascontiguousarray(pieces).tobytes()
    return pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(ends.astype("<i8")), pa.py_buffer(data)).cast(pa.string())


def merkle_proofs(rows: DataFrame, tree: str, order: str, leaf: str) -> DataFrame:
    """``row``, ``leaf``, ``steps``, ``siblings``, ``subroot`` and ``root`` for every row of ``rows``.

    ``row`` is the input row as a struct. The values of column ``tree`` name the trees, a null
    one too, and rank them; within one, leaves (column ``leaf``, digests) stand by ``order``,
    equal ones by digest. ``subroot`` is the root of the row's tree, ``root`` that of all trees.
    ``steps`` has a character for each level from the leaf to ``root``: ``l`` or ``r`` where the
    sibling is on the left or right, ``-`` where there is none; ``siblings`` joins the siblings'
    digests in this order. An empty table gives an empty result.
    """
    with_python(rows)
    own = saved(rows.select(
        F.col(tree).alias("tree_key"), F.col(order).alias("order_key"), F.col(leaf).alias("leaf"), F.struct("*").alias("row")
    ), "leaves")  # else the sort would sample the rows by hashing them all
    numbered = _numbered(own, "tree_key", "order_key", "leaf")
    sizes = numbered.groupBy("tree_key").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    trees = saved(_numbered(sizes, "tree_key").select(
        F.col("tree_key").alias("key"), "first", "size", F.col("number").alias("tree")
    ), "trees")
    total = trees.count()
    nodes = numbered.join(trees, F.col("tree_key").eqNullSafe(F.col("key"))).select(
        "tree", (F.col("number") - F.col("first")).alias("place"), "size", "leaf", "row"
    )
    tiers, joined = [_built(nodes)], False  # `joined`: the last tier is over the trees' roots
    while True:
        last, below = tiers[-1], F.struct("tree", "segment").alias("row")
        if not last.where("segments > 1").isEmpty():
            nodes = last.select("tree", F.col("segment").alias("place"), F.col("segments").alias("size"), F.col("root").alias("leaf"), below)
        elif not joined:
            joined, over_trees = True, len(tiers)
            nodes = last.select(
                F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(total).cast("long").alias("size"), F.col("root").alias("leaf"), below
            )
        else:
            break
        tiers.append(_built(nodes))
    # From the top down, each segment gets the path from its root to the top.
    paths = _proved(tiers[-1].selectExpr("*", "'' AS steps", "'' AS siblings", "cast(null AS string) AS subroot"))
    for level in range(len(tiers) - 2, -1, -1):
        above = saved(paths.select(
            "row.tree", "row.segment", "steps", "siblings", F.col("leaf" if level == over_trees - 1 else "subroot").alias("subroot"),
            F.col("root").alias("top"),
        ), "paths")
        paths = _proved(tiers[level].join(above, ["tree", "segment"]).drop("root").withColumnRenamed("top", "root"))
    return paths


def folded(leaf: Column, steps: Column, siblings: Column) -> Column:
    """The root that a leaf and its path lead to."""
    nothing = F.lit("")
    up = F.aggregate(
        F.split(steps, ""), F.struct(leaf.alias("node"), F.lit(1).alias("at")),
        lambda a, step: F.struct(
            F.sha2(F.concat(
                F.when(step == "l", F.substr(siblings, a["at"], F.lit(DIGEST))).otherwise(nothing), a["node"],
                F.when(step == "r", F.substr(siblings, a["at"], F.lit(DIGEST))).otherwise(nothing),
            ), 256).alias("node"),
            F.when(step == "-", a["at"]).otherwise(a["at"] + DIGEST).alias("at"),
        ),
    )
    return F.when(steps == "", leaf).otherwise(up["node"])
