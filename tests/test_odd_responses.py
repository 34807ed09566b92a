"""One odd value in a price-service response costs only itself. All responses are made up for the test."""

import datetime as dt
import os

import pytest

from folio.operators import pricing
from folio.sources import feeds
from folio.sources.tables import load_tables
from tests.conftest import M, make_tables

T0 = dt.datetime(2020, 1, 2, 6)


def responses(spark, *rows):
    return make_tables(spark, feed_responses=[(feed, "S", T0, body) for feed, body in rows]).feed_responses


@pytest.mark.parametrize("feed, key, parse", [
    ("fx", "Time Series FX (Daily)", feeds.parse_fx_daily), ("foreign", "Time Series (Daily)", feeds.parse_equity_daily),
])
def test_days(spark, feed, key, parse):
    body = '{"%s": {"2020-01-01": "n/a", "2020-01-02": {"4. close": "2.5"}, "2020-01-03": {"4. close": "2d"}, "2020-01-04": {}, "2020-01-05": {"4. close": 3}}}'
    got = {r.date.day: r.close for r in parse(responses(spark, (feed, body % key))).collect()}
    assert got == {1: None, 2: 2.5, 3: None, 4: None, 5: 3.0}


def test_elements(spark):
    local = '{"data": ["x", {"code": "AAA", "close_date": "2020-01-01T00:00:00+1100", "close_price": 5}, 7]}'
    got = [(r.code, r.close_price) for r in feeds.parse_exchange_prices(responses(spark, ("local", local))).collect()]
    assert sorted(got, key=str) == [("AAA", 5.0), (None, None), (None, None)]
    crypto = '{"data": ["x", {"symbol": "C", "quote": {"AUD": {"price": 5}, "USD": 7}}, {"symbol": "D", "quote": 1}]}'
    got = {r.symbol: r.price for r in feeds.parse_crypto_listings(responses(spark, ("crypto", crypto))).collect()}
    assert got == {None: None, "C": 5.0, "D": None}


def test_one_absurd_price_stops_nothing(spark):
    series = '{"Time Series (Daily)": {"2020-01-01": {"4. close": "%s"}}}'
    body = ('{"data": [{"code": "BIG", "close_date": "2020-01-01", "close_price": 1e11}, {"code": "OK", "close_date": "2020-01-01", '
            '"close_price": 5}, {"code": "UND", "close_price": 7}, {"code": "NIL", "close_date": "2020-01-01", "close_price": null}]}')
    rows = [("local", None, T0, body), ("foreign", "USB", T0, series % "6e9"), ("foreign", "USD", T0, series % "4e9"),
            ("fx", "AUDUSD", T0, '{"Time Series FX (Daily)": {"2020-01-01": {"4. close": "0.5"}, "2020-01-02": {"4. close": "-"}}}'),
            ("crypto", None, T0, '{"data": [{"symbol": "C", "quote": {"AUD": {"price": -3e10}}}, {"symbol": "D", "quote": {}}]}')]
    names = ["BIG", "OK", "UND", "NIL"]
    t = make_tables(spark, feed_responses=rows, asset_info=[(n, n, "ASX", None) for n in names],
                    asset_values=[(T0.date(), "BIG", M(9)), (T0.date(), "OK", M(9))])
    got = sorted((r.feed, r.code, r.reason) for r in pricing.rejected_quotes(t.feed_responses).collect())
    assert got == [
        ("crypto", "C", "too_large"), ("crypto", "D", "no_price"), ("foreign", "USB", "too_large"), ("fx", "AUDUSD", "no_price"),
        ("local", "BIG", "too_large"), ("local", "NIL", "no_price"), ("local", "UND", "no_date"),
    ]
    board = pricing.price_board(pricing.latest_quotes(pricing.quote_candidates(t.feed_responses)), t.asset_info, T0.date())
    merged = {r.name: float(r.unit_price) for r in pricing.merge_board(t.asset_values, board).collect()}
    assert merged == {"BIG": 9.0, "OK": 5.0, "cash": 1.0}


def test_quotes_come_from_one_scan(spark, data_dir):
    responses = load_tables(spark, os.path.join(data_dir, "sf0.001")).feed_responses
    plan = pricing.latest_quotes(pricing.quote_candidates(responses))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan parquet") == 1 and plan.count("from_json([") <= 1


@pytest.mark.parametrize("body, reason", [
    ('{"data": [], "x": NaN}', "malformed"), ('{"data": [-Infinity]}', "malformed"), ('{"data": []}] junk', "malformed"),
    (None, "missing"), (" \n\t", "missing"), ('{"data": []} junk', "malformed"), ("{'data': []}", "malformed"),
    ('{"data": []}, {"data": []}', "malformed"), ("[1]", "malformed"), ('{"data": "[1,2]"}', "unexpected"),
    ('{"data": {}}', "unexpected"), ('{"data": null}', "unexpected"), ('{"data": []}', None), (' {"a": 1, "data": [1]}\n', None),
])
def test_reasons(spark, body, reason):
    got = [r.reason for r in feeds.rejected_payloads(responses(spark, ("local", body))).collect()]
    assert got == [reason] * bool(reason)
