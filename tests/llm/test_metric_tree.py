"""Greatest inner products against a search through all pairs."""

import numpy as np
import pytest

from folio.llm.metric_tree import nearest_by_product


def all_pairs(rows, queries, k):
    found = []
    for query, q in queries.items():
        scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in rows.items() if i != query)
        found += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, vector array<long>, scores string")


@pytest.mark.parametrize("spread", [1, 40])
def test_equals_a_search_through_all_pairs(spark, spread):
    rng = np.random.default_rng(spread)
    centres = rng.integers(-200, 200, (30, 6))  # in tight groups pages are skipped, in wide ones they are not
    vectors = centres[rng.integers(0, 30, 1500)] + rng.integers(-spread, spread + 1, (1500, 6))
    vectors[:400] = vectors[0]  # many copies of one vector
    rows = {i - 100: v.tolist() for i, v in enumerate(vectors)}
    rows[2000], rows[2001], rows[2002] = [], [5], [0] * 6
    queries = {i: v for i, v in rows.items() if i % 20 == 0 or i >= 2000}
    odd = [(None, [1]), (3000, None), (3001, [1, None, 3]), (0, rows[0])]
    got = nearest_by_product(
        table(spark, [*rows.items(), *odd]), table(spark, [*queries.items(), *odd[:3]]), page_rows=50, batch_rows=40
    )
    assert sorted(map(tuple, got.collect())) == all_pairs(rows, queries, 5)


def test_few_rows(spark):
    rows = table(spark, [(1, [1, 2]), (2, [3, 4]), (3, [-1, 0])])
    assert sorted(map(tuple, nearest_by_product(rows, rows.where("vec_id = 1")).collect())) == [(1, 1, 2, 11), (1, 2, 3, -1)]
    assert nearest_by_product(rows.where("vec_id = 1"), rows.where("vec_id = 1")).collect() == []
    assert nearest_by_product(rows.where("false"), rows).collect() == []
    assert nearest_by_product(rows, rows.where("false")).collect() == []
