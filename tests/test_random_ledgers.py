"""Small random ledgers, prices and balances: Spark jobs equal the reference SQL.

The generated rows are made up for the test. They include what real exports
carry: repeated rows, null keys and quantities, zero quantities, entries on days
without a price, entries after the last price date, second prices for a day, odd
class spellings and loan interest on non-report days.
"""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from folio.operators import history_sql, snapshot_sql
from folio.plans import jobs
from tests.conftest import make_tables
from tests.oracle import compare, duckdb_rows

START = dt.date(2020, 1, 1)
days = st.integers(min_value=0, max_value=75).map(lambda n: START + dt.timedelta(days=n))
money = st.one_of(st.none(), st.integers(min_value=-500, max_value=900).map(lambda n: Decimal(n) / 4))
portfolio = st.sampled_from([1, 2, 3])

ledger_row = st.tuples(
    portfolio,
    st.one_of(st.none(), days),
    st.sampled_from(["AAA", "BBB", "cash", "AAA ", None]),
    st.sampled_from(["index", "speculative", "leveraged", "Index", None]),
    st.sampled_from(["shares", "dollars", "coins", None]),
    st.sampled_from(["buy", "sell", "proceeds from sale", "loan interest", "dividend", None]),
    st.one_of(money, st.just(Decimal(0))),
)
price_row = st.tuples(days, st.sampled_from(["AAA", "BBB", "cash"]), st.one_of(st.none(), st.integers(1, 90).map(Decimal)))
bank_row = st.tuples(portfolio, days, st.sampled_from(["main account", "side account"]), money)
loan_row = st.tuples(portfolio, days, money)
setting_row = st.tuples(
    st.sampled_from([None, "side account"]),
    st.one_of(st.none(), st.just(Decimal(1000))),
    st.one_of(st.none(), days),
    st.one_of(st.none(), st.just(Decimal(50))),
    st.one_of(st.none(), st.just(Decimal(300))),
    st.one_of(st.none(), days),
)

QUERIES = {
    "holdings_snapshot": snapshot_sql.HOLDINGS_SNAPSHOT,
    "market_values": history_sql.MARKET_VALUES,
    "daily_holdings": history_sql.DAILY_HOLDINGS,
    "net_worth_history": history_sql.NET_WORTH_HISTORY,
    "unleveraged_history": history_sql.UNLEVERAGED_HISTORY,
}


@settings(deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(
    ledger=st.lists(ledger_row, min_size=1, max_size=40).map(lambda rows: rows + rows[:3]),
    prices=st.lists(price_row, min_size=1, max_size=40),
    bank=st.lists(bank_row, max_size=15),
    loans=st.lists(loan_row, max_size=10),
    settings_rows=st.lists(setting_row, max_size=2),
)
def test_random_tables_match_reference_sql(spark, ledger, prices, bank, loans, settings_rows):
    tables = make_tables(
        spark,
        ledger=ledger,
        asset_values=prices,
        bank_balances=bank,
        loan_balances=loans,
        portfolio_settings=[(i + 1, *row) for i, row in enumerate(settings_rows)],
    )
    root = tempfile.mkdtemp(prefix="random-tables-")
    for name, df in tables.__dict__.items():
        df.coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    for name, sql in QUERIES.items():
        got = [tuple(r) for r in getattr(jobs, name)(spark, root).collect()]
        problem = compare(got, duckdb_rows(root, sql))
        assert problem is None, f"{name}: {problem}"
