"""From landed price-service responses to one AUD price per asset.

Every usable quote is reduced to a candidate row ``(kind, feed, code, best)`` where
``best`` orders quotes the way the board picks them: by quote date, then fetch
time, then value. The greatest candidate per key is the latest quote; that is a
plain ``max`` aggregate, partial on each partition, so the same step serves the
batch board and the streaming board (where the maxima live in state). The board is
then assembled from those maxima: local closes as they are, foreign closes divided
by the latest AUD/USD rate, and coins from the newest usable listing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.config import DEFAULT, ReportConfig
from folio.sources import feeds

BEST = "best"


def asset_pairs(asset_info: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """(feed, code, name) for every asset row a feed prices; repeated rows once."""
    rows = asset_info.filter(F.col("code").isNotNull())
    by_feed = [
        ("foreign", F.col("exchange") == cfg.foreign_exchange),
        ("local", F.col("exchange") == cfg.local_exchange),
        ("crypto", F.col("category") == cfg.crypto_category),
    ]
    parts = [rows.filter(cond).select(F.lit(feed).alias("feed"), "code", "name") for feed, cond in by_feed]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()


def tracked_symbols(asset_info: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The distinct (feed, code) pairs to price."""
    return asset_pairs(asset_info, cfg).select("feed", "code").distinct()


def _best(date: Column, fetched_at: Column, value: Column) -> Column:
    return F.struct(date.alias("date"), fetched_at.alias("fetched_at"), value.cast("double").alias("value"))


def quote_candidates(feed_responses: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Every usable quote as ``(kind, feed, code, best)``, from one pass over the responses.

    Kinds: ``close`` (a share close, foreign in USD or local in AUD), ``fx`` (an AUD/USD
    close), ``coin`` (a priced coin of a listing) and ``response`` (one per usable
    response, carrying only its fetch time).
    """
    feed, itself = F.col("feed"), F.col("place") == 0
    usable = F.col("price").isNotNull() & (F.col("date").isNotNull() | (feed == "crypto"))
    kind = F.when(itself, F.lit("response")).when(feed == "fx", F.lit("fx")).when(feed == "crypto", F.lit("coin")).otherwise(F.lit("close"))
    code = F.when(itself, F.lit("")).when(feed == "fx", F.lit(cfg.fx_symbol)).otherwise(F.col("code"))
    day = F.when(feed != "crypto", F.col("date"))
    return feeds.quotes(feed_responses, cfg.quote_currency).filter(itself | usable).select(
        kind.alias("kind"), "feed", code.alias("code"), _best(day, F.col("fetched_at"), F.col("price")).alias(BEST)
    )


def latest_quotes(candidates: DataFrame) -> DataFrame:
    """The greatest candidate per (kind, feed, code)."""
    return candidates.groupBy("kind", "feed", "code").agg(F.max(BEST).alias(BEST))


def latest_closes(best: DataFrame, asset_info: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Each tracked share symbol's close on its own latest quoted day."""
    return (
        best.filter(F.col("kind") == "close")
        .join(tracked_symbols(asset_info, cfg), ["feed", "code"], "left_semi")
        .select(
            "feed",
            "code",
            F.col("best.date").alias("close_date"),
            F.col("best.fetched_at").alias("fetched_at"),
            F.col("best.value").alias("close"),
        )
    )


def latest_fx_rate(best: DataFrame) -> DataFrame:
    """The AUD/USD close of the greatest date (then latest fetch, then greatest close)."""
    return best.filter(F.col("kind") == "fx").select(
        F.col("best.date").alias("rate_date"),
        F.col("best.fetched_at").alias("fetched_at"),
        F.col("best.value").alias("usd_per_aud"),
    )


def convert_currency(best: DataFrame, asset_info: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Latest foreign closes in AUD, all divided by the one latest exchange rate."""
    rate = latest_fx_rate(best).select("usd_per_aud").scalar()
    return (
        latest_closes(best, asset_info, cfg)
        .filter((F.col("feed") == "foreign") & rate.isNotNull())
        .select("code", "close_date", (F.col("close") * F.try_divide(F.lit(1.0), rate)).alias("close_aud"))
    )


def held_crypto_quotes(best: DataFrame, asset_info: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """AUD price of each tracked coin in the newest usable listing.

    A coin's greatest candidate carries the newest listing's fetch time exactly
    when that listing prices it; coins priced only by older listings drop out.
    """
    newest = best.filter((F.col("kind") == "response") & (F.col("feed") == "crypto")).select(F.col("best.fetched_at")).scalar()
    return (
        best.filter((F.col("kind") == "coin") & (F.col("best.fetched_at") == newest))
        .join(tracked_symbols(asset_info, cfg), ["feed", "code"], "left_semi")
        .select("code", F.col("best.fetched_at").alias("fetched_at"), F.col("best.value").alias("price"))
    )


def _as_date(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of.cast("date")
    if isinstance(as_of, (dt.date, dt.datetime)):
        as_of = as_of.isoformat()[:10]
    return F.lit(as_of).cast("date")


def board_quotes(best: DataFrame, asset_info: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """(feed, code, price) in AUD for every quote the board uses."""
    closes = latest_closes(best, asset_info, cfg)
    local = closes.filter(F.col("feed") == "local").select("feed", "code", F.col("close").alias("price"))
    foreign = convert_currency(best, asset_info, cfg).select(
        F.lit("foreign").alias("feed"), "code", F.col("close_aud").alias("price")
    )
    crypto = held_crypto_quotes(best, asset_info, cfg).select(F.lit("crypto").alias("feed"), "code", "price")
    return local.unionByName(foreign).unionByName(crypto)


def price_board(best: DataFrame, asset_info: DataFrame, as_of, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """One AUD price per asset name plus ``cash`` at 1, every row stamped ``as_of``.

    Quotes map to names by feed and code; a name priced twice takes the greater
    price. The stamp is the run date however old a close is (see ``stale_quotes``).
    """
    named = board_quotes(best, asset_info, cfg).join(asset_pairs(asset_info, cfg), ["feed", "code"])
    cash = best.sparkSession.range(1).select(F.lit(cfg.cash_name).alias("name"), F.lit(1.0).alias("price"))
    return (
        named.select("name", "price")
        .unionByName(cash)
        .groupBy("name")
        .agg(F.max("price").alias("unit_price"))
        .select(_as_date(as_of).alias("date"), "name", "unit_price")
    )


def price_board_display(board: DataFrame) -> DataFrame:
    """The board with its date as ``dd-MMM-yyyy`` text, such as 28-Jun-2024."""
    return board.select(F.date_format("date", "dd-MMM-yyyy").alias("date"), "name", "unit_price")


def stale_quotes(
    best: DataFrame, asset_info: DataFrame, as_of, max_age_days: int = 7, cfg: ReportConfig = DEFAULT
) -> DataFrame:
    """Share quotes on the board whose close is more than ``max_age_days`` old."""
    age = F.datediff(_as_date(as_of), F.col("close_date")).cast("int")
    return (
        latest_closes(best, asset_info, cfg)
        .join(asset_pairs(asset_info, cfg), ["feed", "code"])
        .select("feed", "code", "name", "close_date", age.alias("age_days"))
        .filter(F.col("age_days") > max_age_days)
    )


def missing_quotes(best: DataFrame, asset_info: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Tracked pairs without a usable quote, so the board lacks their price."""
    quoted = latest_closes(best, asset_info, cfg).select("feed", "code").unionByName(
        held_crypto_quotes(best, asset_info, cfg).select(F.lit("crypto").alias("feed"), "code")
    )
    return tracked_symbols(asset_info, cfg).join(quoted, ["feed", "code"], "left_anti")


def ticker_collisions(asset_info: DataFrame) -> DataFrame:
    """Codes shared by two or more distinct names, with their names and exchanges."""
    return (
        asset_info.filter(F.col("code").isNotNull())
        .select("code", "name", "exchange")
        .distinct()
        .groupBy("code")
        .agg(
            F.array_sort(F.collect_set("name")).alias("names"),
            F.array_sort(F.collect_set("exchange")).alias("exchanges"),
        )
        .filter(F.size("names") >= 2)
    )


def daily_history(candidates: DataFrame, kind: str, feed: str) -> DataFrame:
    """Per (code, date): the close of the latest fetch, ties by the greater close."""
    return (
        candidates.filter((F.col("kind") == kind) & (F.col("feed") == feed))
        .groupBy("code", F.col("best.date").alias("date"))
        .agg(F.max(F.struct(F.col("best.fetched_at").alias("fetched_at"), F.col("best.value").alias("close"))).alias("s"))
        .select("code", "date", "s.close", "s.fetched_at")
    )


def equity_close_history(feed_responses: DataFrame) -> DataFrame:
    """Daily USD closes of every foreign symbol, tracked or not, deduplicated over fetches."""
    return (
        daily_history(quote_candidates(feed_responses), "close", "foreign")
        .withColumnRenamed("code", "symbol")
        .select("symbol", "date", "close", "fetched_at")
    )


def fx_rate_history(feed_responses: DataFrame) -> DataFrame:
    """Daily AUD/USD closes deduplicated over fetches."""
    return daily_history(quote_candidates(feed_responses), "fx", "fx").select(
        "date", F.col("close").alias("usd_per_aud"), "fetched_at"
    )


# The size from which the price table can't hold a price.
TOO_LARGE = 1e10


def rejected_quotes(feed_responses: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Single quotes of usable responses that can't become a price, with the reason.

    ``no_price``; ``no_date``, for the local exchange; or ``too_large`` for the price table in
    AUD, foreign closes being converted at the latest rate, or taken as they are without one.
    """
    fx = feed_responses.filter(F.col("feed") == "fx")
    rate = latest_fx_rate(latest_quotes(quote_candidates(fx, cfg))).select("usd_per_aud").scalar()
    feed, price = F.col("feed"), F.col("price")
    aud = F.when(feed == "foreign", F.coalesce(price * F.try_divide(F.lit(1.0), rate), price)).when(feed != "fx", price)
    reason = (
        F.when(price.isNull(), F.lit("no_price"))
        .when((feed == "local") & F.col("date").isNull(), F.lit("no_date"))
        .when(F.abs(aud) >= TOO_LARGE, F.lit("too_large"))
    )
    return (
        feeds.quotes(feed_responses, cfg.quote_currency).filter("place > 0").withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("feed", "code", F.col("date").alias("quote_date"), "fetched_at", "price", "reason")
    )


def merge_board(asset_values: DataFrame, board: DataFrame) -> DataFrame:
    """The price table after upserting the board by (date, name).

    Rows whose key the board carries are replaced, repeats included; the board's
    prices are rounded half up to 8 decimals. A price too large for the table is left
    out and replaces nothing (see ``rejected_quotes``). Re-running with the same board
    yields the same table.
    """
    new_rows = board.select(
        "date", "name", F.round("unit_price", 8).try_cast("decimal(18,8)").alias("unit_price")
    ).filter(F.col("unit_price").isNotNull())
    kept = asset_values.join(new_rows.select("date", "name"), ["date", "name"], "left_anti")
    return kept.select("date", "name", "unit_price").unionByName(new_rows)
