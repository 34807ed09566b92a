"""Properties of the jobs that hold whatever the data: checked by brute force and on plans."""

import os

import pytest
from pyspark.sql import functions as F
from folio.operators.prices import deduplicated_prices
from folio.plans import jobs
from folio.sources.tables import Tables, load_tables
from tests.oracle import compare


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_portfolios_do_not_affect_each_other(spark, small):
    t = load_tables(spark, small)
    chosen = [r.portfolio_id for r in t.ledger.select("portfolio_id").distinct().orderBy("portfolio_id").collect()][::3]
    keep = F.col("portfolio_id").isin(chosen)
    part = Tables(**{
        name: (df.filter(keep) if "portfolio_id" in df.columns else df) for name, df in t.__dict__.items()
    })
    whole = jobs.history_of(t).filter(keep)
    assert compare(_rows(jobs.history_of(part)), _rows(whole)) is None


KEYS = {
    "deduplicated_prices": ["date", "name"],
    "running_positions": ["portfolio_id", "name", "account_class", "unit_type", "date"],
    "portfolio_config": ["portfolio_id"],
    "holding_calendar": ["portfolio_id", "date"],
    "market_values": ["portfolio_id", "name", "account_class", "unit_type", "date"],
    "unit_holdings": ["portfolio_id", "name", "account_class", "unit_type"],
    "ledger_cash": ["portfolio_id", "account_class"],
    "cash_totals": ["portfolio_id", "date"],
    "savings_timeline": ["portfolio_id", "date"],
    "net_worth_history": ["portfolio_id", "date"],
    "unleveraged_history": ["portfolio_id", "date"],
    "latest_portfolio_summary": ["portfolio_id"],
    "monthly_net_worth": ["portfolio_id", "month"],
    "tracked_symbols": ["feed", "code"],
    "latest_closes": ["feed", "code"],
    "price_board": ["name"],
    "equity_close_history": ["symbol", "date"],
    "fx_rate_history": ["date"],
    "ticker_collisions": ["code"],
}


# Responses stored without their requested symbol keep a group of their own.
NULLABLE = {"equity_close_history": {"symbol"}}


@pytest.mark.parametrize("name", sorted(KEYS))
def test_keys_are_unique(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    keys = KEYS[name]
    assert df.groupBy(*keys).count().filter("count > 1").count() == 0
    required = [k for k in keys if k not in NULLABLE.get(name, set())]
    assert df.filter(" OR ".join(f"{k} IS NULL" for k in required)).count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["net_worth_history", "unleveraged_history", "holdings_snapshot", "market_values", "price_board", "daily_holdings"]
)
def test_plans_have_no_cartesian_product_or_python(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert bad not in plan, (name, bad)


def test_filters_and_columns_reach_the_scan(spark, small):
    plan = _plan(jobs.ledger_cash(spark, small))
    assert "PushedFilters: [IsNotNull(unit_type), EqualTo(unit_type,dollars), IsNotNull(account_class), Not(EqualNullSafe(tx" in plan
    assert "ReadSchema: struct<portfolio_id:bigint,account_class:string,unit_type:string,txn_type:string,qty:decimal(18,8)>" in plan
