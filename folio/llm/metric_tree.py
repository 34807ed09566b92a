"""Exact nearest vectors by inner product, searched best first in a metric tree.

Every vector lies on a page of the tree, that of the pivot nearest to it. A page has a covering
radius, the distance of its farthest vector, and each vector keeps its distance to the pivot,
its parent; pivots are nodes of the same kind under the pivots of the level above. By the
triangle inequality these stored distances bound how near anything below a node can be to a
query, so most pages, and most vectors of the others, need no product.

Inner products order vectors as distances do once each vector has one more component that
makes all of them equally long, and queries have zero there.

The pivots are drawn from a bounded sample, which decides how much can be skipped, not what is
found. Queries are searched in batches of bounded size. A batch first visits the page nearest
to each query; the results so far bound what the other pages must offer to be visited.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.tables import saved, with_python

TILE = 1 << 21  # products computed at a time
SLACK = 1e-6  # share by which bounds are widened against rounding
NONE = np.iinfo(np.int64).min
RESULTS = "query_id long, scores array<double>, ids array<long>"


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows, filled up with zeros to ``width``."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if len(values) == width * len(column):
        return values.reshape(len(column), width).astype(float)
    rows = np.zeros((len(column), width))
    rows[np.repeat(np.arange(len(column)), lengths), np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return rows


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class MetricTree:
    """Pivots of two levels: ``pages`` hang under ``nodes``; all rows have the component that evens out lengths."""

    nodes: np.ndarray
    pages: np.ndarray
    parent: np.ndarray  # the node above each page
    away: np.ndarray  # the distance of each page's pivot from it
    radius: np.ndarray  # of each page

    @classmethod
    def fit(cls, sample: np.ndarray, pages: int) -> MetricTree:
        pivots = np.random.default_rng(7).permutation(np.unique(sample, axis=0))[:pages]
        nodes = pivots[: int(len(pivots) ** 0.5)]
        between = _distances(pivots, nodes)
        parent = between.argmin(axis=1)
        return cls(nodes, pivots, parent, between[np.arange(len(pivots)), parent], np.zeros(len(pivots)))

    def place(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The page of each row, the nearest under its nearest node, and the distance to the page's pivot."""
        node = _distances(rows, self.nodes).argmin(axis=1)
        page, away = np.zeros(len(rows), np.int64), np.zeros(len(rows))
        for one in np.unique(node):
            own, below = np.flatnonzero(node == one), np.flatnonzero(self.parent == one)
            between = _distances(rows[own], self.pages[below])
            nearest = between.argmin(axis=1)
            page[own], away[own] = below[nearest], between[np.arange(len(own)), nearest]
        return page, away

    def least(self, page: int, to_node: np.ndarray) -> np.ndarray:
        """The least distance that anything on a page can have, from the distance of its node alone."""
        return np.abs(to_node[:, self.parent[page]] - self.away[page]) - self.radius[page]


class Search:
    """A batch of queries with the best ``k`` results of each so far, best first; unused places have id ``NONE``."""

    def __init__(self, tree: MetricTree, length: float, vectors: np.ndarray, scores: np.ndarray, ids: np.ndarray):
        self.tree, self.vectors, self.scores, self.ids = tree, vectors, scores.copy(), ids.copy()
        self.points = np.hstack([vectors, np.zeros((len(vectors), 1))])
        self.squares = (vectors**2).sum(axis=1) + length**2
        self.to_node = _distances(self.points, tree.nodes)

    def reach(self) -> np.ndarray:
        """How far from each query a vector can be and still enter its results."""
        return np.sqrt(np.maximum(self.squares - 2 * self.scores[:, -1], 0)) * (1 + SLACK) + SLACK

    def visit(self, page: int, asking: np.ndarray, ids: np.ndarray, vectors: np.ndarray, away: np.ndarray) -> None:
        """Compares the queries ``asking`` with vectors of a page, as far as the stored distances allow."""
        reach = self.reach()
        asking = asking[self.tree.least(page, self.to_node[asking]) <= reach[asking]]
        to_pivot = _distances(self.points[asking], self.tree.pages[[page]])[:, 0]
        near = to_pivot - self.tree.radius[page] <= reach[asking]
        asking, to_pivot = asking[near], to_pivot[near]
        order = np.argsort(away)
        ids, vectors, away = ids[order], vectors[order], away[order]
        step = max(1, TILE // max(1, len(ids)))
        for at in range(0, len(asking), step):
            some, pivot = asking[at : at + step], to_pivot[at : at + step]
            first = np.searchsorted(away, (pivot - reach[some]).min())
            last = np.searchsorted(away, (pivot + reach[some]).max(), side="right")
            if first < last:
                self._merge(some, ids[first:last], self.vectors[some] @ vectors[first:last].T)

    def _merge(self, some: np.ndarray, ids: np.ndarray, products: np.ndarray) -> None:
        k = self.scores.shape[1]
        least = self.scores[some, -1]
        if products.shape[1] > k:
            least = np.maximum(least, np.partition(products, -k, axis=1)[:, -k]) if np.isneginf(least).any() else least
        query, found = np.nonzero(products >= least[:, None])
        if not len(query):
            return
        changed = np.unique(query)
        row = np.concatenate([np.repeat(changed, k), query])
        score = np.concatenate([self.scores[some[changed]].ravel(), products[query, found]])
        key = np.concatenate([self.ids[some[changed]].ravel(), ids[found]])
        order = np.lexsort((key, -score, row))
        row, score, key = row[order], score[order], key[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        kept = rank < k
        self.scores[some[row[kept]], rank[kept]] = score[kept]
        self.ids[some[row[kept]], rank[kept]] = key[kept]


def nearest_by_product(
    vectors: DataFrame, queries: DataFrame, k: int = 5, page_rows: int = 2000, sample_rows: int = 20_000, batch_rows: int = 16_384
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of ``vectors`` with the greatest inner product for every query.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers. A query's own row,
    by ``vec_id``, is left out; ties go to the smaller id, and with fewer than ``k`` other rows
    all are returned. Null ids and vectors take no part, a shorter vector counts as filled up
    with zeros, and rows with one id count as one, with the smallest vector. Scores are exact
    below 2**53. At most ``sample_rows`` vectors become pivots, with pages of about
    ``page_rows`` vectors as far as they last; batches hold about ``batch_rows`` queries.
    """
    whole = "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    one_each = lambda table: table.where(whole).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    # No result needs more than k + 1 copies of a vector, the query's own row included.
    copy = F.row_number().over(Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id"))
    different = saved(with_python(one_each(vectors)).withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    asked = saved(one_each(queries), "queries")
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    total, width, longest = different.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
    rounds = -(-asked.count() // batch_rows)
    if not total or not rounds:
        return _ranked(vectors.sparkSession.createDataFrame([], RESULTS), k)
    width, length = max(width, asked.agg(F.max(F.size("vector"))).first()[0]), longest**0.5

    def points(column: pa.Array) -> np.ndarray:
        rows = matrix(column, width)
        return np.hstack([rows, np.sqrt(np.maximum(longest - (rows * rows).sum(axis=1), 0))[:, None]])

    sample = different.select("vector").sample(min(1.0, sample_rows / total), seed=7)
    tree = MetricTree.fit(points(sample.toArrow()["vector"].combine_chunks()), -(-total // page_rows))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            page, away = tree.place(points(batch["vector"]))
            yield pa.record_batch({"page": page, "away": away, "vec_id": batch["vec_id"], "vector": batch["vector"]})

    placed = saved(different.mapInArrow(place, "page long, away double, vec_id long, vector array<long>"), "placed")
    pages = saved(placed.repartitionByRange("page", "vec_id").sortWithinPartitions("page"), "pages")
    for page, radius in pages.groupBy("page").agg(F.max("away")).collect():  # no more pages than sampled rows
        tree.radius[page] = radius * (1 + SLACK)

    found = []
    for turn in range(rounds):
        batch = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(rounds)) == turn).toArrow()
        if len(batch):
            ids, asking = batch["vec_id"].to_numpy(), matrix(batch["vector"].combine_chunks(), width)
            found.append(_searched(pages, tree, length, ids, asking, k + 1))
    return _ranked(reduce(DataFrame.unionByName, found), k)


def _searched(pages: DataFrame, tree: MetricTree, length: float, query_ids: np.ndarray, vectors: np.ndarray, k: int) -> DataFrame:
    """``query_id``, ``scores`` and ``ids``: the best ``k`` of all pages for a batch of queries."""
    home, _ = tree.place(np.hstack([vectors, np.zeros((len(vectors), 1))]))

    def search(scores: np.ndarray, ids: np.ndarray, at_home: bool) -> DataFrame:
        shared = pages.sparkSession.sparkContext.broadcast((tree, vectors, scores, ids))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree, vectors, scores, ids = shared.value
            state = Search(tree, length, vectors, scores, ids)
            for rows in batches:
                page, vec_ids, away = (rows[c].to_numpy() for c in ("page", "vec_id", "away"))
                components = matrix(rows["vector"], vectors.shape[1])
                promise = {one: tree.least(one, state.to_node).min() for one in np.unique(page)}
                for one in sorted(promise, key=promise.get):
                    own = page == one
                    state.visit(one, np.flatnonzero((home == one) == at_home), vec_ids[own], components[own], away[own])
            new = np.flatnonzero((state.ids != ids).any(axis=1))
            yield pa.record_batch({
                "query_id": query_ids[new],
                "scores": pa.array(list(state.scores[new]), pa.list_(pa.float64())),
                "ids": pa.array(list(state.ids[new]), pa.list_(pa.int64())),
            })

        return pages.where(F.col("page").isin(np.unique(home).tolist()) if at_home else F.lit(True)).mapInArrow(run, RESULTS)

    scores, ids = np.full((len(vectors), k), -np.inf), np.full((len(vectors), k), NONE)
    nearest = saved(_best(search(scores, ids, at_home=True), k), "nearest")
    known = nearest.toPandas()  # k results for each query of the batch
    for at, best, found in zip(pd.Index(query_ids).get_indexer(known["query_id"]), known["scores"], known["ids"]):
        scores[at, : len(found)], ids[at, : len(found)] = best, found
    return saved(_best(search(scores, ids, at_home=False).unionByName(nearest), k), "nearest")


def _best(results: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of all partial results of each query, each vector once."""
    each = results.select("query_id", F.inline(F.arrays_zip("scores", "ids"))).where(F.col("ids") != int(NONE)).distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("scores"), "ids"))
    top = each.withColumn("rank", rank).where(F.col("rank") <= k).groupBy("query_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "scores", "ids"))).alias("top")
    )
    return top.select("query_id", F.col("top.scores").alias("scores"), F.col("top.ids").alias("ids"))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    others = F.slice(F.filter(F.arrays_zip("ids", "scores"), lambda x: x["ids"] != F.col("query_id")), 1, k)
    return found.select("query_id", F.posexplode(others).alias("at", "x")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("x.ids").alias("vec_id"), F.col("x.scores").cast("long").alias("score")
    )
