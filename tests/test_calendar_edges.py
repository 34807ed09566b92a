"""Report calendars at their edges: no usable price at all, and a calendar start after L."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from folio.operators import history_sql
from folio.plans import jobs
from tests.conftest import make_tables
from tests.oracle import compare, duckdb_rows

D = dt.date

CASES = {
    "no usable price": dict(
        ledger=[(1, D(2020, 1, 1), "AAA", "index", "shares", "buy", None)] * 2,
        asset_values=[(D(2020, 1, 1), "AAA", None)],
    ),
    "calendar start after the last price": dict(
        ledger=[
            (1, D(2020, 1, 22), "AAA", "index", "shares", "buy", Decimal(-121)),
            (1, D(2020, 3, 7), "AAA", "Index", "dollars", "sell", Decimal(-125)),
            (1, D(2020, 3, 7), "AAA", "index", "shares", "buy", Decimal(1)),
        ],
        asset_values=[(D(2020, 1, 17), "BBB", Decimal(68)), (D(2020, 1, 10), "AAA", Decimal(4))],
        portfolio_settings=[(1, None, None, None, None, None, D(2020, 2, 18))],
    ),
    "calendar start inside the entries": dict(
        ledger=[
            (1, D(2020, 1, 1), "AAA", "index", "shares", "buy", Decimal(2)),
            (1, D(2020, 1, 3), "BBB", "index", "shares", "buy", Decimal(1)),
            (1, D(2020, 2, 20), "AAA", "index", "shares", "sell", Decimal(-1)),
        ],
        asset_values=[(D(2020, 1, d), n, Decimal(d)) for d in (1, 2, 3, 10, 20, 31) for n in ("AAA", "BBB")],
        portfolio_settings=[(1, None, None, None, None, None, D(2020, 1, 15))],
    ),
}

SQL = {
    "holding_calendar": history_sql.HOLDING_CALENDAR,
    "daily_holdings": history_sql.DAILY_HOLDINGS,
    "market_values": history_sql.MARKET_VALUES,
    "net_worth_history": history_sql.NET_WORTH_HISTORY,
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_calendar_edges_match_reference_sql(spark, case):
    tables = make_tables(spark, **CASES[case])
    root = tempfile.mkdtemp(prefix="calendar-")
    for name, df in tables.__dict__.items():
        df.coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    for name, sql in SQL.items():
        got = [tuple(r) for r in getattr(jobs, name)(spark, root).collect()]
        problem = compare(got, duckdb_rows(root, sql))
        assert problem is None, f"{case} / {name}: {problem}"
