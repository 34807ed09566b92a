"""Jobs: each reads the tables under a root folder and returns one report.

Every function here takes ``(spark, root)``, where ``root`` holds the input tables
as ``<name>.parquet``, and returns a DataFrame. History jobs save their shared
intermediates when called; report writers also write their files first. Jobs only compose the operators; the work is in
:mod:`folio.operators` and :mod:`folio.sources`.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.config import DEFAULT, ReportConfig
from folio.functions.columns import utc_day
from folio.operators import history as H
from folio.operators import positions as P
from folio.operators import pricing as Q
from folio.operators import quality
from folio.operators import returns as R
from folio.operators import snapshot as S
from folio.operators.prices import deduplicated_prices as _dedup
from folio.operators.prices import price_coverage as _coverage
from folio.sources import feeds
from folio.session import materialize, stored
from folio.sources.tables import Tables, load_tables


@dataclasses.dataclass(frozen=True)
class HistoryInputs:
    prices: DataFrame
    entries: DataFrame
    positions: DataFrame
    config: DataFrame
    values: DataFrame
    dealt_values: DataFrame  # the same with the column that they are dealt out by
    frame: DataFrame


def history_inputs(t: Tables, cfg: ReportConfig = DEFAULT, with_loans: bool = True) -> HistoryInputs:
    """The shared chain of the history reports.

    Prices, daily ledger entries and the portfolio parameters are read by several branches of
    each report, so they are stored once per run (see :func:`folio.session.stored`); the ledger
    itself is scanned once. Without loans (the loan-free report) interest
    entries stay in the positions, where they become cash holdings, and no
    liabilities are read.
    """
    prices = stored(_dedup(t.asset_values), "prices")
    position_cfg = cfg if with_loans else dataclasses.replace(cfg, interest_type=None)
    loans = t.loan_balances if with_loans else None
    holdings = stored(P.by_holding(P.daily_entries(t.ledger, position_cfg)), "holdings")
    entries = P.by_day(holdings)
    positions = P.running_positions(entries)
    config = stored(P.portfolio_config(entries, t.bank_balances, loans, t.portfolio_settings, positions, position_cfg), "portfolios")
    values = P.market_values(holdings, config, prices)
    frame = H.report_frame(holdings, prices, t.bank_balances, config, loans, position_cfg)
    return HistoryInputs(prices, entries, positions, config, values.drop("part"), values, frame)


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return H.net_worth_rows(history_inputs(load_tables(spark, root)).frame)


def _per_row(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return _rows(spark, root).select("portfolio_id", "date", *columns)


# Prices and positions -----------------------------------------------------


def deduplicated_prices(spark: SparkSession, root: str) -> DataFrame:
    return _dedup(load_tables(spark, root).asset_values)


def price_coverage(spark: SparkSession, root: str) -> DataFrame:
    return _coverage(_dedup(load_tables(spark, root).asset_values))


def running_positions(spark: SparkSession, root: str) -> DataFrame:
    return P.running_positions(P.daily_entries(load_tables(spark, root).ledger)).drop("next_date")


def portfolio_config(spark: SparkSession, root: str) -> DataFrame:
    return history_inputs(load_tables(spark, root)).config.select(*P.CONFIG_COLUMNS)


def holding_calendar(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    h = history_inputs(load_tables(spark, root))
    return P.holding_calendar(h.positions, h.config, h.prices, start, end)


def daily_holdings(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Every holding's position on every report day, or on those from ``start`` to ``end``."""
    h = history_inputs(load_tables(spark, root))
    return P.daily_holdings(h.positions, h.config, h.prices, start, end)


def market_values(spark: SparkSession, root: str) -> DataFrame:
    return history_inputs(load_tables(spark, root)).values


def value_by_asset(spark: SparkSession, root: str) -> DataFrame:
    return P.value_by_asset(history_inputs(load_tables(spark, root)).dealt_values)


def value_by_asset_total(spark: SparkSession, root: str) -> DataFrame:
    return P.value_by_asset_total(history_inputs(load_tables(spark, root)).dealt_values)


def value_by_class(spark: SparkSession, root: str) -> DataFrame:
    return P.value_by_class(history_inputs(load_tables(spark, root)).dealt_values)


def owed_cash(spark: SparkSession, root: str) -> DataFrame:
    return P.owed_cash(history_inputs(load_tables(spark, root)).dealt_values)


def compound_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    return P.compound_benchmarks(P.value_by_class(history_inputs(load_tables(spark, root)).dealt_values))


# Holdings snapshot ----------------------------------------------------------


def unit_holdings(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return S.unit_holdings(t.ledger, _dedup(t.asset_values))


def unpriced_holdings(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return S.unpriced_holdings(t.ledger, _dedup(t.asset_values))


def ledger_cash(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return S.ledger_cash(t.ledger, _dedup(t.asset_values))


def bank_cash(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return S.bank_cash(t.bank_balances, _dedup(t.asset_values))


def net_earmarked_cash(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return S.net_earmarked_cash(t.ledger, _dedup(t.asset_values), t.bank_balances, t.portfolio_settings)


def snapshot_of(t: Tables, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return S.holdings_snapshot(t.ledger, _dedup(t.asset_values), t.bank_balances, t.portfolio_settings, cfg)


def holdings_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_of(load_tables(spark, root))


def class_allocation(spark: SparkSession, root: str) -> DataFrame:
    return S.class_allocation(holdings_snapshot(spark, root))


def asset_exposure(spark: SparkSession, root: str) -> DataFrame:
    return S.asset_exposure(unit_holdings(spark, root))


def approx_holders_per_asset(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_holders_per_asset(unit_holdings(spark, root))


# Savings, net worth and leverage -----------------------------------------------


def cash_totals(spark: SparkSession, root: str) -> DataFrame:
    return H.cash_totals(load_tables(spark, root).bank_balances)


def cumulative_contributions(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return H.cumulative_contributions(P.daily_entries(t.ledger), _dedup(t.asset_values))


def savings_timeline(spark: SparkSession, root: str) -> DataFrame:
    return H.savings_timeline(history_inputs(load_tables(spark, root)).frame)


def savings_target(spark: SparkSession, root: str) -> DataFrame:
    return H.savings_target(history_inputs(load_tables(spark, root)).frame)


def net_worth(spark: SparkSession, root: str) -> DataFrame:
    return H.net_worth(_rows(spark, root))


def loan_to_value(spark: SparkSession, root: str) -> DataFrame:
    return _per_row(spark, root, "lvr")


def principal_repaid(spark: SparkSession, root: str) -> DataFrame:
    return _per_row(spark, root, "principal_repaid")


def cumulative_interest(spark: SparkSession, root: str) -> DataFrame:
    return _per_row(spark, root, "interest_paid")


def leveraged_net(spark: SparkSession, root: str) -> DataFrame:
    return _per_row(spark, root, "leveraged_net")


def savings_total(spark: SparkSession, root: str) -> DataFrame:
    return _per_row(spark, root, "savings_total", "savings_zeroed")


def growth_attribution(spark: SparkSession, root: str) -> DataFrame:
    return _per_row(spark, root, "net_worth_zeroed", "capital_gain")


def leveraged_index(spark: SparkSession, root: str) -> DataFrame:
    return _per_row(spark, root, "leveraged_index")


def leveraged_targets(spark: SparkSession, root: str) -> DataFrame:
    return _per_row(spark, root, "leveraged_target_7", "leveraged_target_10")


def history_of(t: Tables, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return H.net_worth_history(H.net_worth_rows(history_inputs(t, cfg).frame, cfg))


def net_worth_history(spark: SparkSession, root: str) -> DataFrame:
    return history_of(load_tables(spark, root))


def unleveraged_of(t: Tables, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return H.unleveraged_history(history_inputs(t, cfg, with_loans=False).frame)


def unleveraged_history(spark: SparkSession, root: str) -> DataFrame:
    return unleveraged_of(load_tables(spark, root))


def lost_interest_entries(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return H.lost_interest_entries(t.ledger, H.net_worth_rows(history_inputs(t).frame))


def latest_portfolio_summary(spark: SparkSession, root: str) -> DataFrame:
    return H.latest_portfolio_summary(net_worth_history(spark, root))


def top_portfolios_by_net_worth(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return H.top_portfolios_by_net_worth(latest_portfolio_summary(spark, root), k)


def monthly_net_worth(spark: SparkSession, root: str) -> DataFrame:
    return H.monthly_net_worth(net_worth_history(spark, root))


def net_worth_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return H.net_worth_quantiles(latest_portfolio_summary(spark, root))


def value_changes(spark: SparkSession, root: str) -> DataFrame:
    """Why each portfolio's net worth changed from month to month."""
    return R.value_changes(net_worth_history(spark, root))


def holding_returns(spark: SparkSession, root: str) -> DataFrame:
    """Money put into and taken out of every holding, with its value and simple return."""
    t = load_tables(spark, root)
    return R.holding_returns(t.ledger, materialize(_dedup(t.asset_values)))


def deposit_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    """Each portfolio's own deposits as if they had grown at fixed yearly rates."""
    h = history_inputs(load_tables(spark, root))
    return R.deposit_benchmarks(P.value_by_class(h.dealt_values), h.entries, h.prices)


def deposit_growth_rate(spark: SparkSession, root: str) -> DataFrame:
    """The yearly growth at which each portfolio's own deposits would have reached its latest value."""
    h = history_inputs(load_tables(spark, root))
    return R.deposit_growth_rate(P.value_by_class(h.dealt_values), h.entries, h.prices)


def realised_gains(spark: SparkSession, root: str) -> DataFrame:
    """Gain or loss of every sale, the oldest units first, for a yearly tax return."""
    t = load_tables(spark, root)
    return R.realised_gains(t.ledger, materialize(_dedup(t.asset_values)))


# Ledger checks -------------------------------------------------------------------


def ledger_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return quality.ledger_quarantine(load_tables(spark, root).ledger)


def repeated_ledger_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.repeated_ledger_rows(load_tables(spark, root).ledger)


# Price services ---------------------------------------------------------------


def _best(t: Tables) -> DataFrame:
    """The latest quotes, one per symbol, saved once for all that a report reads from them."""
    return materialize(Q.latest_quotes(Q.quote_candidates(t.feed_responses)))


def default_as_of(feed_responses: DataFrame):
    """The run date of a refresh: the UTC calendar day of the newest landed response."""
    return feed_responses.select(utc_day(F.max("fetched_at"))).scalar()


def tracked_symbols(spark: SparkSession, root: str) -> DataFrame:
    return Q.tracked_symbols(load_tables(spark, root).asset_info)


def parse_fx_daily(spark: SparkSession, root: str) -> DataFrame:
    return feeds.parse_fx_daily(load_tables(spark, root).feed_responses)


def parse_equity_daily(spark: SparkSession, root: str) -> DataFrame:
    return feeds.parse_equity_daily(load_tables(spark, root).feed_responses)


def parse_exchange_prices(spark: SparkSession, root: str) -> DataFrame:
    return feeds.parse_exchange_prices(load_tables(spark, root).feed_responses)


def parse_crypto_listings(spark: SparkSession, root: str) -> DataFrame:
    return feeds.parse_crypto_listings(load_tables(spark, root).feed_responses)


def rejected_payloads(spark: SparkSession, root: str) -> DataFrame:
    return feeds.rejected_payloads(load_tables(spark, root).feed_responses)


def rejected_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Single quotes that can't become a price, with the reason."""
    return Q.rejected_quotes(load_tables(spark, root).feed_responses)


def latest_fx_rate(spark: SparkSession, root: str) -> DataFrame:
    return Q.latest_fx_rate(_best(load_tables(spark, root)))


def latest_closes(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return Q.latest_closes(_best(t), t.asset_info)


def convert_currency(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return Q.convert_currency(_best(t), t.asset_info)


def held_crypto_quotes(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return Q.held_crypto_quotes(_best(t), t.asset_info)


def price_board(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = load_tables(spark, root)
    return Q.price_board(_best(t), t.asset_info, default_as_of(t.feed_responses) if as_of is None else as_of)


def price_board_display(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return Q.price_board_display(price_board(spark, root, as_of))


def stale_quotes(spark: SparkSession, root: str, as_of=None, max_age_days: int = 7) -> DataFrame:
    t = load_tables(spark, root)
    when = default_as_of(t.feed_responses) if as_of is None else as_of
    return Q.stale_quotes(_best(t), t.asset_info, when, max_age_days)


def missing_quotes(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return Q.missing_quotes(_best(t), t.asset_info)


def ticker_collisions(spark: SparkSession, root: str) -> DataFrame:
    return Q.ticker_collisions(load_tables(spark, root).asset_info)


def equity_close_history(spark: SparkSession, root: str) -> DataFrame:
    return Q.equity_close_history(load_tables(spark, root).feed_responses)


def fx_rate_history(spark: SparkSession, root: str) -> DataFrame:
    return Q.fx_rate_history(load_tables(spark, root).feed_responses)


def ledger_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Ledger entries that reports misfile only for letter case or stray white space, with the intended labels."""
    t = load_tables(spark, root)
    return quality.ledger_corrections(t.ledger, t.asset_info)
