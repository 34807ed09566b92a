"""Checks that point at ledger rows to fix at the source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEDGER_COLUMNS = ["portfolio_id", "date", "name", "account_class", "unit_type", "txn_type", "qty"]


def ledger_quarantine(ledger: DataFrame) -> DataFrame:
    """Rows the position and history reports drop for a missing key, with the first reason."""
    reason = (
        F.when(F.col("date").isNull(), F.lit("null_date"))
        .when(F.col("name").isNull(), F.lit("null_name"))
        .when(F.col("account_class").isNull(), F.lit("null_account_class"))
        .when(F.col("unit_type").isNull(), F.lit("null_unit_type"))
    )
    return ledger.select(*LEDGER_COLUMNS, reason.alias("reason")).filter(F.col("reason").isNotNull())


def repeated_ledger_rows(ledger: DataFrame) -> DataFrame:
    """Entries stored more than once (all columns equal, nulls equal), with their count."""
    return (
        ledger.groupBy(*LEDGER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


# Labels that the reports look for, by ledger column; names come from the assets.
LABELS = {
    "account_class": ("index", "speculative", "leveraged"),
    "unit_type": ("dollars",),
    "txn_type": ("buy", "sell", "proceeds from sale", "loan interest"),
}


def _plain(label: str | Column) -> Column:
    """A label in lower case, without white space (no-break spaces included) at its ends."""
    return F.lower(F.regexp_replace(label, r"(?U)^\s+|\s+$", ""))


def ledger_corrections(ledger: DataFrame, asset_info: DataFrame) -> DataFrame:
    """Ledger rows with a label mistyped only in letter case or outer white space.

    Each keeps its columns and gets a ``corrected_`` one per label column: the known label
    where exactly one fits a mistyped value, else the value as stored.
    """
    names = asset_info.select("name").union(asset_info.sparkSession.createDataFrame([("cash",)], "name string")).distinct()
    known = names.groupBy(_plain("name").alias("plain")).agg(F.collect_set("name").alias("labels"))
    mistyped = ~F.array_contains("labels", F.col("name")) & (F.size("labels") == 1)
    corrected = {"name": F.when(mistyped, F.col("labels")[0])}
    for column, labels in LABELS.items():
        corrected[column] = F.when(_plain(column).isin(*labels) & ~F.col(column).isin(*labels), _plain(column))
    rows = ledger.join(known, _plain("name") == F.col("plain"), "left").withColumns(
        {f"corrected_{column}": label for column, label in corrected.items()}
    )
    return rows.where(F.coalesce(*(f"corrected_{column}" for column in corrected)).isNotNull()).select(
        *ledger.columns, *(F.coalesce(f"corrected_{column}", column).alias(f"corrected_{column}") for column in corrected)
    )
