"""One small portfolio worked by hand: its snapshot and its daily history.

The ledger exercises an asset priced only once, an asset held in two classes, an
unpriced trade, interest on a non-report date, two interest entries on one date,
interest needing truncation, split loan rows, a null key and a null type.
"""

import math

import pytest

from folio.operators import history as H
from folio.operators.prices import deduplicated_prices
from folio.plans.jobs import history_inputs, history_of, unleveraged_of
from tests.conftest import D, M, collect_sorted, make_tables

P = 1


def _ledger():
    rows = [
        ("2019-10-01", "AAA", "index", "shares", "buy", 100),
        ("2019-10-01", "BBB", "index", "shares", "buy", 10),
        ("2019-10-01", "COIN", "speculative", "coins", "buy", 2),
        ("2019-10-01", "cash", "index", "dollars", "dividend", 200),
        ("2019-10-30", "AAA", "leveraged", "shares", "loan purchase", 3000),
        ("2019-11-15", "AAA", "index", "shares", "buy", 10),
        ("2019-11-20", "cash", "leveraged", "dollars", "loan interest", -50),
        ("2019-11-30", "COIN", "speculative", "coins", "sell", -2),
        ("2019-11-30", "cash", "speculative", "dollars", "proceeds from sale", 2400),
        ("2019-11-30", "cash", "leveraged", "dollars", "loan interest", -400.75),
        ("2019-12-31", "cash", "leveraged", "dollars", "loan interest", -200.25),
        ("2019-12-31", "cash", "leveraged", "dollars", "loan interest", -199.60),
        ("2019-12-31", "AAA", None, "shares", "dividend", 5),
        ("2019-12-31", "AAA", "index", "shares", None, 1),
    ]
    return [(P, D(d), n, c, u, t, M(q)) for d, n, c, u, t, q in rows]


def _prices():
    table = {
        "AAA": {"10-01": 50, "10-30": 50, "11-30": 52, "12-15": 53, "12-31": 55},
        "BBB": {"10-01": 20},
        "COIN": {"10-01": 1000, "10-30": 1100, "11-30": 1200, "12-31": 1300},
        "cash": {"10-01": 1, "10-30": 1, "11-30": 1, "12-15": 1, "12-31": 1},
    }
    return [(D(f"2019-{day}"), name, M(p)) for name, days in table.items() for day, p in days.items()]


def _tables(spark):
    bank = [
        ("10-01", "main account", 8000),
        ("10-30", "main account", 9000),
        ("11-30", "main account", 12000),
        ("12-31", "main account", 13000),
        ("10-01", "side account", 1000),
        ("10-30", "side account", 1000),
        ("12-31", "side account", 0),
    ]
    loans = [("10-01", 0), ("10-30", 149949), ("11-30", 149000), ("12-15", 148500), ("12-31", 100000), ("12-31", 48000)]
    return make_tables(
        spark,
        ledger=_ledger(),
        asset_values=_prices(),
        bank_balances=[(P, D(f"2019-{d}"), n, M(a)) for d, n, a in bank],
        loan_balances=[(P, D(f"2019-{d}"), M(a)) for d, a in loans],
        portfolio_settings=[(P, None, M(149949), D("2019-10-30"), M(4451), None, None)],
    )


DATES = ["10-01", "10-30", "11-15", "11-30", "12-15", "12-31"]
N = None
EXPECTED = {
    "index_value": [5400, 5200, 0, 5920, 6030, 6305],
    "speculative_value": [2000, 2200, 0, 2400, 2400, 2400],
    "leveraged_value": [0, 150000, 0, 156000, 159000, 165000],
    "liabilities": [0, 149949, N, 149000, 148500, 148000],
    "net_worth": [16200, 17251, N, 24720, 16330, 36105],
    "lvr": [0, 0.8968, N, 0.8577, 0.9009, 0.8039],
    "principal_repaid": [0, 0, 0, 949, 1449, 1949],
    "interest_paid": [0, 0, 0, 400, 400, 800],
    "leveraged_net": [0, 150000, 0, 155600, 158600, 164200],
    "savings_total": [16000, 17000, 17200, 17949, -751, 20349],
    "savings_zeroed": [11549, 12549, 12749, 13498, -5202, 15898],
    "cash_accounts": [9000, 10000, 10000, 12000, N, 13000],
    "contributions": [7200, 7200, 7200, 7200, N, 7200],
    "owed_cash": [200, 200, N, 2600, 2600, 2600],
    "savings_target": [0, 1906.8493, 2958.9041, 3945.2055, 4931.5068, 5983.5616],
    "net_worth_zeroed": [0, 1051, N, 8520, 130, 19905],
    "capital_gain": [-11549, -11498, N, -4978, 5332, 4007],
    "leveraged_index": [0, 100.034, 0, 103.7686, 105.7693, 109.5039],
    "leveraged_target_7": [0, 100, 100.297, 100.5763, 100.8563, 101.1559],
    "leveraged_target_10": [0, 100, 100.4187, 100.8128, 101.2084, 101.6321],
}


def _close(got, want):
    if want is None:
        return got is None
    return got is not None and math.isclose(got, want, abs_tol=6e-5)


def test_history(spark):
    rows = collect_sorted(history_of(_tables(spark)), "date")
    assert [r["date"] for r in rows] == [D(f"2019-{d}") for d in DATES]
    for column, values in EXPECTED.items():
        got = [r[column] for r in rows]
        assert all(_close(g, w) for g, w in zip(got, values)), (column, got, values)
    assert all(isinstance(r["interest_paid"], int) for r in rows)


def test_unleveraged_history(spark):
    rows = collect_sorted(unleveraged_of(_tables(spark)), "date")
    got = [r["net_worth"] for r in rows]
    want = [16200, 17200, None, 18170.75, None, 19955.60]
    assert [r["date"] for r in rows] == [D(f"2019-{d}") for d in DATES]
    assert all(_close(g, w) for g, w in zip(got, want)), got


def test_lost_interest(spark):
    t = _tables(spark)
    rows = H.net_worth_rows(history_inputs(t).frame)
    lost = H.lost_interest_entries(t.ledger, rows).collect()
    assert [(r["date"], float(r["qty"])) for r in lost] == [(D("2019-11-20"), -50.0)]


@pytest.mark.parametrize("shuffle", [1, 7])
def test_history_ignores_input_order(spark, shuffle):
    t = _tables(spark)
    reordered = t.__class__(**{**t.__dict__, "ledger": t.ledger.repartition(shuffle).orderBy("qty")})
    base = collect_sorted(history_of(t), "date")
    other = collect_sorted(history_of(reordered), "date")
    assert base == other
