"""Daily boards in the price table, reports by it, and estimates over many portfolios."""

import math
import os
from collections import Counter

from pyspark.sql import functions as F
from folio.operators.history import QUANTILES
from folio.plans import jobs
from tests.conftest import D, M, make_tables


def _rows(df):
    return Counter((r.date, r.name, None if r.unit_price is None else round(float(r.unit_price), 8)) for r in df.collect())


def test_an_entry_in_the_far_future_adds_only_its_own_day(spark):
    entry = lambda day, name: (1, D(day), name, "index", "shares", "buy", M(1))
    t = make_tables(
        spark, ledger=[entry("2020-01-01", "A"), entry("2204-01-01", "B")], asset_values=[(D("2020-01-03"), "A", M(2))]
    )
    h = jobs.history_inputs(t)
    got = sorted((r.date.isoformat(), r.name) for r in jobs.P.daily_holdings(h.positions, h.config, h.prices).collect())
    assert got == [("2020-01-01", "A"), ("2020-01-02", "A"), ("2020-01-03", "A"), ("2204-01-01", "A"), ("2204-01-01", "B")]


def test_estimates_stay_within_their_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    held = jobs.unit_holdings(spark, root).where("qty <> 0").groupBy("name").agg(F.count_distinct("portfolio_id").alias("n"))
    exact = {r.name: r.n for r in held.collect()}
    rows = jobs.approx_holders_per_asset(spark, root).collect()
    assert {r.name for r in rows} == set(exact) and len(rows) == len(exact)
    assert all(abs(r.approx_holders - exact[r.name]) <= 0.05 * exact[r.name] for r in rows)

    values = sorted(r.net_worth for r in jobs.latest_portfolio_summary(spark, root).collect())
    found = {r.q: r.net_worth for r in jobs.net_worth_quantiles(spark, root).collect()}
    assert set(found) == set(QUANTILES)
    for q, value in found.items():
        ranks = [i + 1 for i, v in enumerate(values) if v == value]
        assert ranks and min(abs(r - math.ceil(q * len(values))) for r in ranks) <= 0.01 * len(values)
