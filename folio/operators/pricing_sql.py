"""Reference SQL (DuckDB) for the price services: validation, parsing and the board.

Uses DuckDB's JSON path functions instead of typed parsing. ``as_of`` is the UTC
day of the newest landed response, as in the Spark jobs.
"""

PARSED = """
feeds AS (SELECT feed, symbol, CAST(fetched_at AS TIMESTAMP) AS fetched_at, body FROM feed_responses),
checked AS (
  SELECT *, CASE
    WHEN body IS NULL OR trim(body) = '' THEN 'missing'
    WHEN NOT coalesce(try(json_type(body)) = 'OBJECT', false) THEN 'malformed'
    WHEN NOT coalesce(
         (feed = 'fx' AND try(json_type(body, '$."Time Series FX (Daily)"')) = 'OBJECT')
      OR (feed = 'foreign' AND try(json_type(body, '$."Time Series (Daily)"')) = 'OBJECT')
      OR (feed IN ('local', 'crypto') AND try(json_type(body, '$.data')) = 'ARRAY'), false) THEN 'unexpected'
  END AS reason
  FROM feeds
),
series AS (
  SELECT feed, symbol, fetched_at,
         json_extract(body, CASE feed WHEN 'fx' THEN '$."Time Series FX (Daily)"' ELSE '$."Time Series (Daily)"' END) AS bars
  FROM checked WHERE feed IN ('fx', 'foreign') AND reason IS NULL
),
series_rows AS (
  SELECT feed, symbol, fetched_at, CAST(try_strptime(k, '%Y-%m-%d') AS DATE) AS date,
         try_cast(json_extract_string(bars, '$."' || k || '"."4. close"') AS DOUBLE) AS close
  FROM series, unnest(json_keys(bars)) AS t(k)
  WHERE regexp_full_match(k, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(k, '%Y-%m-%d') IS NOT NULL
),
local_rows AS (
  SELECT symbol, fetched_at, json_extract_string(e, '$.code') AS code,
         CAST(try_strptime(substr(json_extract_string(e, '$.close_date'), 1, 10), '%Y-%m-%d') AS DATE) AS close_date,
         try_cast(json_extract_string(e, '$.close_price') AS DOUBLE) AS close_price
  FROM checked, unnest(json_extract(body, '$.data[*]')) AS t(e)
  WHERE feed = 'local' AND reason IS NULL
),
crypto_rows AS (
  SELECT fetched_at, json_extract_string(e, '$.symbol') AS symbol,
         try_cast(json_extract_string(e, '$.quote.AUD.price') AS DOUBLE) AS price
  FROM checked, unnest(json_extract(body, '$.data[*]')) AS t(e)
  WHERE feed = 'crypto' AND reason IS NULL
),
pairs AS (
  SELECT DISTINCT 'foreign' AS feed, code, name FROM asset_info WHERE exchange = 'NYSE' AND code IS NOT NULL
  UNION SELECT DISTINCT 'local', code, name FROM asset_info WHERE exchange = 'ASX' AND code IS NOT NULL
  UNION SELECT DISTINCT 'crypto', code, name FROM asset_info WHERE category = 'crypto' AND code IS NOT NULL
),
tracked AS (SELECT DISTINCT feed, code FROM pairs),
quotes AS (
  SELECT 'foreign' AS feed, symbol AS code, date, fetched_at, close FROM series_rows
  WHERE feed = 'foreign' AND close IS NOT NULL
  UNION ALL
  SELECT 'local', code, close_date, fetched_at, close_price FROM local_rows
  WHERE close_date IS NOT NULL AND close_price IS NOT NULL
),
latest_closes AS (
  SELECT feed, code, date AS close_date, fetched_at, close FROM quotes q
  WHERE EXISTS (SELECT 1 FROM tracked t WHERE t.feed = q.feed AND t.code = q.code)
  QUALIFY row_number() OVER (PARTITION BY feed, code ORDER BY date DESC, fetched_at DESC, close DESC) = 1
),
latest_fx AS (
  SELECT date AS rate_date, fetched_at, close AS usd_per_aud FROM series_rows
  WHERE feed = 'fx' AND close IS NOT NULL ORDER BY date DESC, fetched_at DESC, close DESC LIMIT 1
),
converted AS (
  SELECT c.code, c.close_date, c.close * (1.0 / nullif(r.usd_per_aud, 0)) AS close_aud
  FROM latest_closes c, latest_fx r WHERE c.feed = 'foreign'
),
newest_listing AS (SELECT max(fetched_at) AS t FROM checked WHERE feed = 'crypto' AND reason IS NULL),
held_crypto AS (
  SELECT symbol AS code, fetched_at, max(price) AS price FROM crypto_rows
  WHERE fetched_at = (SELECT t FROM newest_listing) AND price IS NOT NULL
    AND symbol IN (SELECT code FROM tracked WHERE feed = 'crypto')
  GROUP BY symbol, fetched_at
),
as_of AS (SELECT CAST(max(fetched_at) AS DATE) AS d FROM feeds),
board AS (
  SELECT (SELECT d FROM as_of) AS date, name, max(price) AS unit_price FROM (
    SELECT p.name, q.price FROM (
      SELECT 'local' AS feed, code, close AS price FROM latest_closes WHERE feed = 'local'
      UNION ALL SELECT 'foreign', code, close_aud FROM converted
      UNION ALL SELECT 'crypto', code, price FROM held_crypto
    ) q JOIN pairs p ON p.feed = q.feed AND p.code = q.code
    UNION ALL SELECT 'cash', 1.0
  ) GROUP BY name
)"""


def _q(select: str) -> str:
    return "WITH" + PARSED + "\n" + select


REJECTED_PAYLOADS = _q("SELECT feed, symbol, fetched_at, reason FROM checked WHERE reason IS NOT NULL")
PARSE_FX_DAILY = _q("SELECT symbol, fetched_at, date, close FROM series_rows WHERE feed = 'fx'")
PARSE_EQUITY_DAILY = _q("SELECT symbol, fetched_at, date, close FROM series_rows WHERE feed = 'foreign'")
PARSE_EXCHANGE_PRICES = _q("SELECT * FROM local_rows")
PARSE_CRYPTO_LISTINGS = _q("SELECT * FROM crypto_rows")
REJECTED_QUOTES = _q("""SELECT feed, code, quote_date, fetched_at, price, reason FROM (
  SELECT *, CASE
    WHEN price IS NULL THEN 'no_price'
    WHEN feed = 'local' AND quote_date IS NULL THEN 'no_date'
    WHEN feed = 'foreign' AND abs(price) / coalesce((SELECT usd_per_aud FROM latest_fx), 1) >= 1e10 THEN 'too_large'
    WHEN feed IN ('local', 'crypto') AND abs(price) >= 1e10 THEN 'too_large'
  END AS reason
  FROM (
    SELECT feed, symbol AS code, date AS quote_date, fetched_at, close AS price FROM series_rows
    UNION ALL SELECT 'local', code, close_date, fetched_at, close_price FROM local_rows
    UNION ALL SELECT 'crypto', symbol, NULL, fetched_at, price FROM crypto_rows
  )
) WHERE reason IS NOT NULL""")
TRACKED_SYMBOLS = _q("SELECT * FROM tracked")
LATEST_CLOSES = _q("SELECT * FROM latest_closes")
LATEST_FX_RATE = _q("SELECT * FROM latest_fx")
CONVERT_CURRENCY = _q("SELECT * FROM converted")
HELD_CRYPTO_QUOTES = _q("SELECT * FROM held_crypto")
PRICE_BOARD = _q("SELECT * FROM board")
PRICE_BOARD_DISPLAY = _q("SELECT strftime(date, '%d-%b-%Y') AS date, name, unit_price FROM board")
STALE_QUOTES = _q("""SELECT c.feed, c.code, p.name, c.close_date, CAST((SELECT d FROM as_of) - c.close_date AS INTEGER) AS age_days
FROM latest_closes c JOIN pairs p USING (feed, code)
WHERE (SELECT d FROM as_of) - c.close_date > 7""")
MISSING_QUOTES = _q("""SELECT feed, code FROM tracked
EXCEPT SELECT feed, code FROM latest_closes
EXCEPT SELECT 'crypto', code FROM held_crypto""")
EQUITY_CLOSE_HISTORY = _q("""SELECT symbol, date, close, fetched_at FROM series_rows
WHERE feed = 'foreign' AND close IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, close DESC) = 1""")
FX_RATE_HISTORY = _q("""SELECT date, close AS usd_per_aud, fetched_at FROM series_rows
WHERE feed = 'fx' AND close IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date ORDER BY fetched_at DESC, close DESC) = 1""")
TICKER_COLLISIONS = """WITH rows AS (SELECT DISTINCT code, name, exchange FROM asset_info WHERE code IS NOT NULL)
SELECT code, list_sort(list(DISTINCT name)) AS names,
       coalesce(list_sort(list(DISTINCT exchange) FILTER (WHERE exchange IS NOT NULL)), []) AS exchanges
FROM rows GROUP BY code HAVING count(DISTINCT name) >= 2"""
PRICE_REFRESH = _q("""SELECT v.date, v.name, v.unit_price FROM asset_values v
WHERE NOT EXISTS (SELECT 1 FROM board b WHERE b.date = v.date AND b.name = v.name)
UNION ALL SELECT date, name, CAST(round(unit_price, 8) AS DECIMAL(18,8)) FROM board""")

# The streaming board converges on the batch board for the same responses.
PRICE_BOARD_STREAM = PRICE_BOARD
