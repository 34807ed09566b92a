"""The asset price table as valuations read it.

Prices are shared by all portfolios, unless the table has a ``portfolio_id``: then each
portfolio is valued by its own prices, and by the latest date of these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.columns import latest_date


def price_key(prices: DataFrame, *columns: str) -> list[str]:
    """``columns``, with ``portfolio_id`` if each portfolio has its own prices."""
    return ["portfolio_id", *columns] if "portfolio_id" in prices.columns else list(columns)


def with_latest(rows: DataFrame, prices: DataFrame) -> DataFrame:
    """``rows`` with ``latest``, the latest price date that holds for their portfolio; null without any price."""
    if "portfolio_id" not in prices.columns:
        return rows.withColumn("latest", latest_date(prices))
    own = prices.groupBy("portfolio_id").agg(F.max("date").alias("latest"))
    return rows.join(own, "portfolio_id", "left")


def deduplicated_prices(asset_values: DataFrame) -> DataFrame:
    """One price per (date, name): the greatest non-null price.

    Repeated rows and second prices for a day would otherwise multiply every
    valuation row they join to. Names are compared exactly.
    """
    return (
        asset_values.filter(F.col("unit_price").isNotNull())
        .groupBy(*price_key(asset_values, "date", "name"))
        .agg(F.max("unit_price").alias("unit_price"))
    )


def price_coverage(prices: DataFrame) -> DataFrame:
    """Per priced name: first and last price date, number of dates, priced on the latest date."""
    latest = latest_date(prices)
    return (
        prices.groupBy("name")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("date").alias("n_dates"),
        )
        .withColumn("is_current", F.col("last_date") == latest)
    )
