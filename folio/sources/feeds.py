"""Landed price-service responses: validation and parsing, in one pass for all feeds.

Each response row holds the raw body of one request. Its JSON is read once, strictly, which
tells a missing body, malformed JSON and a well-formed answer without the feed's data (a
rate-limit note, an error message) apart. The data's days or elements are taken as raw JSON
text, and each is typed by itself, so an odd value costs only itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.columns import to_number

# Data keys of the feeds and the closing-price field of the daily series.
FX_SERIES = "Time Series FX (Daily)"
EQUITY_SERIES = "Time Series (Daily)"
LISTING_DATA = "data"
CLOSE_FIELD = "4. close"
BODY = f"struct<`{FX_SERIES}`: map<string,string>, `{EQUITY_SERIES}`: map<string,string>, `{LISTING_DATA}`: array<string>>"
ITEM = f"`{CLOSE_FIELD}` string, code string, close_date string, close_price string, symbol string, quote string"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _typed(raw: Column, fields: str) -> Column:
    """An element's fields as text; all null for an element that is no object."""
    return F.from_json(raw, fields, STRICT)


def read_bodies(feed_responses: DataFrame) -> DataFrame:
    """Adds ``reason``, null for a usable response, and ``items``, its quotes as ``(day, item)`` with raw JSON text.

    The body is read as the first of two elements of an array, so that text behind the object
    counts as malformed. ``day`` is set for the daily series only.
    """
    feed, body = F.col("feed"), F.col("parsed")

    def days(key: str) -> Column:
        return F.transform(F.map_entries(body[key]), lambda e: F.struct(e["key"].alias("day"), e["value"].alias("item")))

    elements = F.transform(body[LISTING_DATA], lambda e: F.struct(F.lit(None).cast("string").alias("day"), e.alias("item")))
    whole = lambda kind: F.from_json(F.concat(F.lit("["), "body", F.lit(",{}]")), f"array<{kind}>", STRICT)
    # A body that breaks inside an array reads as one without the array; only a body without data is read again for that.
    reason = (
        F.when(F.col("body").isNull() | ~F.col("body").rlike(r"\S"), F.lit("missing"))
        .when(body.isNull(), F.lit("malformed"))
        .when(F.col("items").isNull(), F.when(whole("map<string,string>").isNull(), F.lit("malformed")).otherwise(F.lit("unexpected")))
    )
    return (
        feed_responses.withColumn("whole", whole(BODY))
        .withColumn("parsed", F.when(F.size("whole") == 2, F.get("whole", F.lit(0))))
        .withColumn("items", F.when(feed == "fx", days(FX_SERIES)).when(feed == "foreign", days(EQUITY_SERIES)).when(
            feed.isin("local", "crypto"), elements))
        .withColumn("reason", reason)
        .drop("whole", "parsed")
    )


def rejected_payloads(feed_responses: DataFrame) -> DataFrame:
    """Responses that are missing, malformed or lack their feed's data, with the reason."""
    return read_bodies(feed_responses).filter(F.col("reason").isNotNull()).select("feed", "symbol", "fetched_at", "reason")


def quotes(feed_responses: DataFrame, currency: str = "AUD") -> DataFrame:
    """Every quote of every usable response: ``feed, symbol, fetched_at, place, code, date, price``.

    ``place`` counts a response's quotes from 1; a row with place 0 and no quote stands for the
    response itself. ``code`` is the requested symbol, or the element's own for the ``local`` and
    ``crypto`` feeds; ``price`` is as quoted, for coins in ``currency``. A ``local`` date is the
    exchange's own day, the first ten characters as written, since converting the timestamp to
    UTC would move it back a day. Days of a series that are no dates are skipped.
    """
    feed = F.col("feed")

    def texts(quote: Column) -> Column:
        item = quote["item"]
        coin = _typed(_typed(item["quote"], "map<string,string>")[currency], "price string")["price"]
        return F.struct(
            F.when(feed == "local", item["code"]).when(feed == "crypto", item["symbol"]).otherwise(F.col("symbol")).alias("code"),
            F.when(feed == "local", F.substring(item["close_date"], 1, 10)).otherwise(quote["day"]).alias("day"),
            F.when(feed == "local", item["close_price"]).when(feed == "crypto", coin).otherwise(item[CLOSE_FIELD]).alias("price"),
        )

    # Filters on a column repeat the work behind it, so JSON is read inside the array and rows are
    # dropped only after it is spread out; the outer form adds no filter on the array of its own.
    typed = F.transform("items", lambda q: F.struct(q["day"].alias("day"), _typed(q["item"], ITEM).alias("item")))
    itself = F.array(F.struct(*(F.lit(None).cast("string").alias(c) for c in ("code", "day", "price"))))
    return (
        read_bodies(feed_responses)
        .select("feed", "symbol", "fetched_at", F.posexplode_outer(F.concat(itself, F.transform(typed, texts))).alias("place", "quote"))
        .filter(F.col("place").isNotNull())
        .select(
            "feed", "symbol", "fetched_at", "place", "quote.code",
            F.try_to_date("quote.day", "yyyy-MM-dd").alias("date"),
            to_number(F.col("quote.price")).alias("price"),
        )
        .filter((F.col("place") == 0) | F.col("date").isNotNull() | feed.isin("local", "crypto"))
    )


def _of(feed_responses: DataFrame, feed: str, currency: str = "AUD") -> DataFrame:
    return quotes(feed_responses.filter(F.col("feed") == feed), currency).filter("place > 0")


def parse_fx_daily(feed_responses: DataFrame) -> DataFrame:
    """One row per quoted day of each AUD/USD daily-series response (USD per AUD)."""
    return _of(feed_responses, "fx").select("symbol", "fetched_at", "date", F.col("price").alias("close"))


def parse_equity_daily(feed_responses: DataFrame) -> DataFrame:
    """One row per quoted day of each foreign-share response, tagged with its symbol (USD)."""
    return _of(feed_responses, "foreign").select("symbol", "fetched_at", "date", F.col("price").alias("close"))


def parse_exchange_prices(feed_responses: DataFrame) -> DataFrame:
    """Code, exchange-local close date and AUD close of each local-exchange element."""
    return _of(feed_responses, "local").select(
        "symbol", "fetched_at", "code", F.col("date").alias("close_date"), F.col("price").alias("close_price")
    )


def parse_crypto_listings(feed_responses: DataFrame, currency: str = "AUD") -> DataFrame:
    """One row per listed coin of each crypto listing, with its price in ``currency``."""
    return _of(feed_responses, "crypto", currency).select("fetched_at", F.col("code").alias("symbol"), "price")
