"""Declared schemas of the input tables.

Money and quantities are ``DECIMAL(18,8)`` so that sums and zero tests are exact;
derived ratios and curves are doubles. Schemas are declared rather than inferred so
a malformed export fails at read time instead of silently changing a type.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 8)
SUM_MONEY = T.DecimalType(28, 8)

LEDGER = T.StructType(
    [
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("name", T.StringType()),
        T.StructField("account_class", T.StringType()),
        T.StructField("unit_type", T.StringType()),
        T.StructField("txn_type", T.StringType()),
        T.StructField("qty", MONEY),
    ]
)

ASSET_INFO = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

ASSET_VALUES = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("name", T.StringType()),
        T.StructField("unit_price", MONEY),
    ]
)

BANK_BALANCES = T.StructType(
    [
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("name", T.StringType()),
        T.StructField("amount", MONEY),
    ]
)

LOAN_BALANCES = T.StructType(
    [
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("amount", MONEY),
    ]
)

PORTFOLIO_SETTINGS = T.StructType(
    [
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("host_account", T.StringType()),
        T.StructField("loan_principal", MONEY),
        T.StructField("loan_start", T.DateType()),
        T.StructField("savings_offset", MONEY),
        T.StructField("monthly_savings_target", MONEY),
        T.StructField("calendar_start", T.DateType()),
    ]
)

FEED_RESPONSES = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

WORKBOOKS = T.StructType(
    [
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)

TABLES = {
    "ledger": LEDGER,
    "asset_info": ASSET_INFO,
    "asset_values": ASSET_VALUES,
    "bank_balances": BANK_BALANCES,
    "loan_balances": LOAN_BALANCES,
    "portfolio_settings": PORTFOLIO_SETTINGS,
    "feed_responses": FEED_RESPONSES,
}
