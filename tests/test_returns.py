"""Gains, returns and growth, worked by hand or by brute force on small made-up ledgers."""

import os
import random
from collections import defaultdict, deque

import pytest

from folio.functions.growth import growth_factor
from folio.operators import history_sql
from folio.operators import returns as R
from folio.operators.prices import deduplicated_prices
from folio.plans import jobs
from tests.conftest import D, M, collect_sorted, make_tables
from tests.oracle import duckdb_rows

def _entries(*rows, portfolio=1):
    return [(portfolio, D(d) if d else None, n, "index", "shares", t, M(q)) for d, n, t, q in rows]


def _prices(**series):
    return [(D(d), name, M(p)) for name, days in series.items() for d, p in days.items()]


def test_gains_use_the_oldest_units_first(spark):
    t = make_tables(
        spark,
        ledger=_entries(
            ("2020-01-01", "AAA", "buy", 10), ("2020-02-01", "AAA", None, 10), ("2020-03-01", "AAA", "sell", -15),
            ("2020-04-01", "AAA", "sell", -8), ("2020-05-01", "AAA", "buy", 4), ("2020-05-01", "AAA", "sell", -4),
            ("2020-01-01", "NEW", "buy", 1), ("2020-06-01", "NEW", "sell", -1), ("2020-06-01", "cash", "fee", -1),
            (None, "AAA", "sell", -1), ("2020-03-01", "AAA", "fee", 0), ("2020-03-01", "AAA", "fee", None),
            ("2020-02-01", "TINY", "buy", "0.00000002"), ("2020-03-01", "TINY", "sell", "-0.00000001"),
        ),
        asset_values=_prices(AAA={"2019-12-30": 1, "2020-02-01": 2, "2020-03-01": 3, "2020-05-01": 5}, NEW={"2020-05-01": 7}, TINY={"2020-01-01": 100000000}),
    )
    rows = collect_sorted(R.realised_gains(t.ledger, deduplicated_prices(t.asset_values)), "name", "date")
    columns = ("qty_out", "unmatched_qty", "proceeds", "cost", "gain")
    assert [(r["name"], r["date"].month, *(r[c] for c in columns)) for r in rows] == [
        ("AAA", 3, 15, 0, 45.0, 20.0, 25.0),  # ten units bought at 1, five at 2
        ("AAA", 4, 8, 3, 15.0, 10.0, 5.0),  # only five were left
        ("AAA", 5, 4, 0, 20.0, 20.0, 0.0),  # bought on the day; the three above stay unmatched
        ("NEW", 6, 1, 0, 7.0, None, None),  # no price yet when it was bought
        ("TINY", 3, M("0.00000001"), 0, 1.0, 1.0, 0.0),
    ]


def _queue_gains(rows, price):
    """Unit by unit: what left, what of it was missing, proceeds and cost per day."""
    held, days = deque(), defaultdict(lambda: [0, 0])
    for day, qty in rows:
        days[day][qty < 0] += abs(qty)
    for day, (came, went) in sorted(days.items()):
        held.extend([day] * came)
        used = [held.popleft() for _ in range(min(went, len(held)))]
        if went:
            yield day, went, went - len(used), len(used) * price[day], sum(price[d] for d in used)


def test_gains_equal_a_queue_of_units(spark):
    rng = random.Random(5)
    days = [f"2020-01-{d:02d}" for d in range(1, 29)]
    price = {D(d): rng.randint(1, 9) for d in days}
    trades = {p: [(rng.choice(days), rng.choice([-4, -3, -2, -1, 1, 2, 3, 4])) for _ in range(rng.randint(1, 40))] for p in range(60)}
    ledger = [row for p, own in trades.items() for row in _entries(*((d, "AAA", "buy", q) for d, q in own), portfolio=p)]
    t = make_tables(spark, ledger=ledger, asset_values=[(d, "AAA", M(p)) for d, p in price.items()])
    got = {
        (r.portfolio_id, r.date, int(r.qty_out), int(r.unmatched_qty), r.proceeds, r.cost)
        for r in R.realised_gains(t.ledger, deduplicated_prices(t.asset_values)).collect()
    }
    assert got == {(p, *row) for p, own in trades.items() for row in _queue_gains([(D(d), q) for d, q in own], price)}


@pytest.mark.parametrize("deposits, years, value, factor", [
    ([100], [1], 107, 1.07),
    ([100, 100], [2, 1], 231, 1.1),
    ([100], [1], 1100, 11),  # the greatest factor that counts
    ([100], [1], 1101, None),
    ([100, -230], [2, 1], -132, 1.1),  # 1.2 fits as well
    ([100, -220], [2, 1], -121, 1.1),  # the sum touches the value without crossing it
    ([100, -220], [2, 1], -121.001, None),
    ([100], [0], 100, None),  # any factor fits
    ([], [], 5, None),
    ([100, 50], [2000, 3], 150, 1.0),  # an entry misdated by centuries
])
def test_growth_factor(deposits, years, value, factor):
    for unit in (1, 1e-6, 1e6):
        found = growth_factor([d * unit for d in deposits], years, value * unit, 0.01, 11)
        assert found == (factor and pytest.approx(factor, rel=1e-6))


def test_growth_of_deposits_reaches_the_value(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    paid = defaultdict(list)
    for portfolio, day, total in sorted(duckdb_rows(root, history_sql.CUMULATIVE_CONTRIBUTIONS)):
        paid[portfolio].append((day, total - (paid[portfolio][-1][2] if paid[portfolio] else 0), total))
    value = {}
    for portfolio, day, *classes in sorted(duckdb_rows(root, history_sql.VALUE_BY_CLASS), key=lambda r: r[:2]):
        value[portfolio] = day, sum(c or 0 for c in classes)
    rows = jobs.deposit_growth_rate(spark, root).collect()
    assert {r.portfolio_id for r in rows} == set(value) and len(rows) == len(value)
    for r in rows:
        day, worth = value[r.portfolio_id]
        assert (r.date, r.value) == (day, pytest.approx(worth))
        own = [(amount, (day - d).days / 365) for d, amount, _ in paid[r.portfolio_id] if d <= day]

        def off(g):
            return sum(a * g**y for a, y in own) - worth

        if r.yearly_growth is None:  # no factor on a dense grid changes the sign
            assert len({off(0.01 * 1.01**k) > 0 for k in range(704)}) == 1 or all(y == 0 for _, y in own)
        else:
            assert off(r.yearly_growth * (1 - 1e-6)) * off(r.yearly_growth * (1 + 1e-6)) <= 0


def test_holding_returns(spark):
    t = make_tables(
        spark,
        ledger=_entries(
            ("2020-01-01", "AAA", "buy", 10), ("2020-06-01", "AAA", "distribution reinvested", 2), ("2020-07-01", "AAA", "sell", -4),
            ("2019-01-01", "OLD", "buy", 1), ("2020-01-01", "OLD", "sell", -1),
        ),
        asset_values=_prices(AAA={"2020-01-01": 10, "2020-06-30": 15, "2021-01-01": 20}, OLD={"2019-06-01": 3}),
    )
    aaa, old = collect_sorted(R.holding_returns(t.ledger, deduplicated_prices(t.asset_values)), "name")
    # 100 put in; 4 units taken out at 15; 8 left at 20, two of them reinvested.
    assert (aaa["money_in"], aaa["money_out"], aaa["current_value"], aaa["simple_return"]) == (100, 60, 160, pytest.approx(1.2))
    assert (old["first_date"], old["unpriced_entries"], old["current_value"], old["simple_return"]) == (D("2019-01-01"), 1, 0, None)


def test_value_changes(spark):
    schema = "portfolio_id long, date date, net_worth double, cash_accounts double, owed_cash double, contributions double, interest_paid long, principal_repaid double"
    history = spark.createDataFrame([
        (1, D("2020-01-10"), 50.0, 5.0, None, 0.0, 0, 0.0),
        (1, D("2020-01-31"), 100.0, 40.0, None, 30.0, 2, 10.0),
        (1, D("2020-02-28"), None, 99.0, None, 30.0, 2, 10.0),  # incomplete, so February has no row
        (1, D("2020-03-27"), 160.0, 60.0, 5.0, 50.0, 5, 14.0),
        (1, D("2020-04-24"), 150.0, 60.0, 5.0, 50.0, 5, None),
    ], schema)
    march, april = [tuple(r) for r in R.value_changes(history).orderBy("month").collect()]
    assert march == (1, D("2020-03-01"), D("2020-01-31"), D("2020-03-27"), 60.0, 15.0, 20.0, 3.0, 4.0, 18.0)
    assert april == (1, D("2020-04-01"), D("2020-03-27"), D("2020-04-24"), -10.0, 0.0, 0.0, 0.0, None, None)
