"""Reference SQL (DuckDB) for the price table and the holdings snapshot.

Written straight from the definitions over tables registered under their own
names; the tests run each statement and compare it with the Spark operator.
"""

PRICES = """
prices AS (
  SELECT date, name, max(unit_price) AS unit_price
  FROM asset_values WHERE unit_price IS NOT NULL GROUP BY date, name
),
latest AS (SELECT max(date) AS l FROM prices)"""

SNAPSHOT_PARTS = PRICES + """,
unit_rows AS (
  SELECT portfolio_id, name, account_class, unit_type,
         CAST(sum(coalesce(qty, 0)) AS DECIMAL(28,8)) AS qty
  FROM ledger
  WHERE name IS NOT NULL AND account_class IS NOT NULL AND unit_type IS NOT NULL
    AND unit_type <> 'dollars'
  GROUP BY ALL
),
unit_holdings AS (
  SELECT u.portfolio_id, p.date, u.name, u.account_class, u.unit_type, u.qty, p.unit_price
  FROM unit_rows u JOIN prices p ON p.name = u.name AND p.date = (SELECT l FROM latest)
),
ledger_cash AS (
  SELECT portfolio_id, (SELECT l FROM latest) AS date, 'cash' AS name, account_class,
         'dollars' AS unit_type, CAST(sum(coalesce(qty, 0)) AS DECIMAL(28,8)) AS qty,
         CAST(1 AS DECIMAL(18,8)) AS unit_price
  FROM ledger
  WHERE unit_type = 'dollars' AND account_class IS NOT NULL
    AND txn_type IS DISTINCT FROM 'loan interest'
  GROUP BY portfolio_id, account_class
),
bank_cash AS (
  SELECT portfolio_id, date, name, 'savings' AS account_class, 'dollars' AS unit_type,
         CAST(amount AS DECIMAL(28,8)) AS qty, CAST(1 AS DECIMAL(18,8)) AS unit_price
  FROM bank_balances WHERE date = (SELECT l FROM latest)
),
pre AS (
  SELECT * FROM (
    SELECT * FROM bank_cash UNION ALL SELECT * FROM unit_holdings UNION ALL SELECT * FROM ledger_cash
  ) WHERE qty IS NULL OR qty <> 0
),
earmarked AS (
  SELECT portfolio_id, sum(qty) AS earmarked FROM pre
  WHERE name = 'cash' AND account_class IN ('index', 'speculative') GROUP BY portfolio_id
),
netted AS (
  SELECT pre.*, coalesce(s.host_account, 'main account') AS host_account,
         CAST(coalesce(e.earmarked, 0) AS DECIMAL(28,8)) AS earmarked
  FROM pre
  LEFT JOIN portfolio_settings s USING (portfolio_id)
  LEFT JOIN earmarked e USING (portfolio_id)
)"""

DEDUPLICATED_PRICES = "WITH" + PRICES + "\nSELECT * FROM prices"

PRICE_COVERAGE = "WITH" + PRICES + """
SELECT name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_dates,
       max(date) = (SELECT l FROM latest) AS is_current
FROM prices GROUP BY name"""

UNIT_HOLDINGS = "WITH" + SNAPSHOT_PARTS + "\nSELECT * FROM unit_holdings"

LEDGER_CASH = "WITH" + SNAPSHOT_PARTS + "\nSELECT * FROM ledger_cash"

BANK_CASH = "WITH" + SNAPSHOT_PARTS + "\nSELECT * FROM bank_cash"

UNPRICED_HOLDINGS = "WITH" + SNAPSHOT_PARTS + """
SELECT u.portfolio_id, u.name, u.account_class, u.unit_type, u.qty,
       (SELECT max(p.date) FROM prices p WHERE p.name = u.name) AS last_price_date
FROM unit_rows u
WHERE u.qty <> 0
  AND NOT EXISTS (SELECT 1 FROM prices p WHERE p.name = u.name AND p.date = (SELECT l FROM latest))"""

NET_EARMARKED_CASH = "WITH" + SNAPSHOT_PARTS + """
SELECT portfolio_id, name, qty AS qty_before, earmarked,
       CAST(qty - earmarked AS DECIMAL(28,8)) AS qty_after
FROM netted WHERE name = host_account"""

HOLDINGS_SNAPSHOT_ROWS = SNAPSHOT_PARTS + """,
snapshot AS (
  SELECT portfolio_id, date, name,
         CAST(CASE WHEN name = host_account THEN qty - earmarked ELSE qty END AS DECIMAL(28,8)) AS qty,
         unit_price, account_class, unit_type
  FROM netted
)"""

HOLDINGS_SNAPSHOT = "WITH" + HOLDINGS_SNAPSHOT_ROWS + """
SELECT portfolio_id, date, name, qty, unit_price, account_class, unit_type,
       CAST(qty AS DOUBLE) * CAST(unit_price AS DOUBLE) AS amount
FROM snapshot"""

CLASS_ALLOCATION = "WITH" + HOLDINGS_SNAPSHOT_ROWS + """,
by_class AS (
  SELECT portfolio_id, account_class,
         coalesce(sum(CAST(qty AS DOUBLE) * CAST(unit_price AS DOUBLE)), 0) AS amount
  FROM snapshot GROUP BY ALL
)
SELECT portfolio_id, account_class, amount,
       amount / nullif(sum(amount) OVER (PARTITION BY portfolio_id), 0) AS share
FROM by_class"""

ASSET_EXPOSURE = "WITH" + SNAPSHOT_PARTS + """
SELECT name, count(DISTINCT portfolio_id) AS n_portfolios,
       CAST(sum(qty) AS DECIMAL(38,8)) AS total_qty,
       sum(CAST(qty AS DOUBLE) * CAST(unit_price AS DOUBLE)) AS total_value
FROM unit_holdings WHERE qty <> 0 GROUP BY name"""

APPROX_HOLDERS_PER_ASSET = "WITH" + SNAPSHOT_PARTS + """
SELECT name, count(DISTINCT portfolio_id) AS approx_holders
FROM unit_holdings WHERE qty <> 0 GROUP BY name"""

# The snapshot writer returns the snapshot's rows.
HOLDINGS_SNAPSHOT_REPORT = HOLDINGS_SNAPSHOT
