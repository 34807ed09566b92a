"""Connected components of a large graph, as a few joins per round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node in ``links`` (columns ``a``, ``b``, of one type).

    ``root`` is the component's smallest node. Each round links the larger neighbours of
    every node to its smallest one, then each node and its smaller neighbours to the
    smallest of them, until only stars are left: a number of rounds logarithmic in the
    length of the longest chain. Self-links name single nodes; nulls are ignored.
    """
    linked = links.where("a IS NOT NULL AND b IS NOT NULL")
    stars = _once(linked.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        before = _content(stars)
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        upward = _once(both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = upward.groupBy("a").agg(F.min("b").alias("low"))
        downward = upward.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = _once(downward.unionByName(lowest.withColumnRenamed("low", "b")))
        if _content(stars) == before:
            break
    nodes = stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
    alone = linked.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("root"))
    return nodes.unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("root"))).unionByName(
        alone.join(stars.select(F.explode(F.array("a", "b")).alias("node")), "node", "left_anti")
    ).distinct()


def _once(edges: DataFrame) -> DataFrame:
    return materialize(edges.distinct())


def _content(edges: DataFrame) -> tuple:
    """Tells two sets of edges apart: their number and the sum of their hashes."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
