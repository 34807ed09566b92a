"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from folio import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table, ``<root>/<name>.parquet``, read with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Tables:
    """One consistent read of every input table.

    The reads are lazy; building both reports from the same ``Tables`` means they
    share one file listing and one latest price date.
    """

    ledger: DataFrame
    asset_info: DataFrame
    asset_values: DataFrame
    bank_balances: DataFrame
    loan_balances: DataFrame
    portfolio_settings: DataFrame
    feed_responses: DataFrame


def load_tables(spark: SparkSession, root: str) -> Tables:
    return Tables(**{name: read_table(spark, root, name) for name in schemas.TABLES})
