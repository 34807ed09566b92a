"""Price-service responses built by hand: parsing, rejection reasons and the board."""

import datetime as dt

from folio.operators import pricing as Q
from folio.sources import feeds
from tests.conftest import make_tables

T0 = dt.datetime(2020, 1, 2, 6, 0, 0)
T1 = dt.datetime(2020, 1, 3, 6, 0, 0)

# Responses made up for the test, in the shapes the four services return.
FX = '{"Time Series FX (Daily)": {"2019-12-30": {"4. close": "0.6990"}, "2019-12-31": {"4. close": "0.8000"}, "not a day": {"4. close": "9"}}}'
UUU = '{"Time Series (Daily)": {"2019-12-30": {"4. close": "78.00"}, "2019-12-31": {"4. close": "80.00"}, "2019-12-27": {"4. close": "-"}}}'
AAA = '{"data": [{"code": "AAA", "close_date": "2019-12-31T00:00:00+1100", "close_price": 55}]}'
CRYPTO = '{"data": [{"symbol": "COIN", "quote": {"AUD": {"price": 1300}}}, {"symbol": "OTHER", "quote": {"AUD": {"price": 5}}}, {"symbol": "NOAUD", "quote": {"USD": {"price": 7}}}]}'
OLD_CRYPTO = '{"data": [{"symbol": "COIN", "quote": {"AUD": {"price": 900}}}, {"symbol": "GONE", "quote": {"AUD": {"price": 3}}}]}'


def _tables(spark):
    responses = [
        ("fx", "AUDUSD", T0, FX),
        ("foreign", "UUU", T0, UUU),
        ("foreign", "BAD", T0, '{"Note": "rate limit"}'),
        ("local", "AAA", T0, AAA),
        ("local", "AAA", T0, AAA),
        ("crypto", None, T1, CRYPTO),
        ("crypto", None, T0, OLD_CRYPTO),
        ("crypto", None, T1, '{"data": [{"symbol": "COIN", "quote": {"AUD": {"pr'),
        ("local", "ZZZ", T0, None),
        ("local", "YYY", T0, "   "),
        ("weather", "X", T0, '{"data": []}'),
    ]
    assets = [
        ("AAA", "AAA", "ASX", "shares"),
        ("UUU", "UUU", "NYSE", "shares"),
        ("BAD", "BAD", "NYSE", "shares"),
        ("COIN", "COIN", None, "crypto"),
        ("GONE", "GONE", None, "crypto"),
        ("COIN", "COIN", None, "crypto"),
    ]
    return make_tables(spark, feed_responses=responses, asset_info=assets)


def test_rejected_reasons(spark):
    t = _tables(spark)
    got = sorted((r.feed, r.symbol or "", r.reason) for r in feeds.rejected_payloads(t.feed_responses).collect())
    assert got == [
        ("crypto", "", "malformed"),
        ("foreign", "BAD", "unexpected"),
        ("local", "YYY", "missing"),
        ("local", "ZZZ", "missing"),
        ("weather", "X", "unexpected"),
    ]


def test_parsers(spark):
    t = _tables(spark)
    fx = sorted((r.date.isoformat(), r.close) for r in feeds.parse_fx_daily(t.feed_responses).collect())
    assert fx == [("2019-12-30", 0.699), ("2019-12-31", 0.8)]
    eq = sorted((r.date.isoformat(), r.close) for r in feeds.parse_equity_daily(t.feed_responses).collect())
    assert eq == [("2019-12-27", None), ("2019-12-30", 78.0), ("2019-12-31", 80.0)]
    local = feeds.parse_exchange_prices(t.feed_responses).collect()
    assert [(r.code, r.close_date.isoformat(), r.close_price) for r in local] == [("AAA", "2019-12-31", 55.0)] * 2
    coins = sorted((r.symbol, r.price) for r in feeds.parse_crypto_listings(t.feed_responses).collect())
    assert coins == [("COIN", 900.0), ("COIN", 1300.0), ("GONE", 3.0), ("NOAUD", None), ("OTHER", 5.0)]


def test_price_board(spark):
    t = _tables(spark)
    best = Q.latest_quotes(Q.quote_candidates(t.feed_responses))
    board = {r.name: r.unit_price for r in Q.price_board(best, t.asset_info, "2020-01-03").collect()}
    assert board == {"AAA": 55.0, "UUU": 100.0, "COIN": 1300.0, "cash": 1.0}
    missing = sorted((r.feed, r.code) for r in Q.missing_quotes(best, t.asset_info).collect())
    assert missing == [("crypto", "GONE"), ("foreign", "BAD")]
    display = {r.name: r.date for r in Q.price_board_display(Q.price_board(best, t.asset_info, "2024-06-28")).collect()}
    assert set(display.values()) == {"28-Jun-2024"}
    stale = sorted((r.code, r.age_days) for r in Q.stale_quotes(best, t.asset_info, "2020-01-10").collect())
    assert stale == [("AAA", 10), ("UUU", 10)]


def test_merge_board_is_idempotent(spark):
    t = _tables(spark)
    prices = spark.createDataFrame(
        [(dt.date(2020, 1, 3), "AAA", 1), (dt.date(2020, 1, 3), "AAA", 2), (dt.date(2020, 1, 2), "AAA", 3)],
        "date DATE, name STRING, unit_price INT",
    ).selectExpr("date", "name", "CAST(unit_price AS DECIMAL(18,8)) AS unit_price")
    best = Q.latest_quotes(Q.quote_candidates(t.feed_responses))
    board = Q.price_board(best, t.asset_info, "2020-01-03")
    once = Q.merge_board(prices, board)
    twice = Q.merge_board(once, board)
    rows = sorted((r.date.isoformat(), r.name, float(r.unit_price)) for r in once.collect())
    assert rows == sorted(
        [("2020-01-02", "AAA", 3.0), ("2020-01-03", "AAA", 55.0), ("2020-01-03", "UUU", 100.0),
         ("2020-01-03", "COIN", 1300.0), ("2020-01-03", "cash", 1.0)]
    )
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
