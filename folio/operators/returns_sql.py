"""Reference SQL (DuckDB) for returns, net-worth changes and deposit benchmarks."""

from folio.operators.history_sql import CUMULATIVE_CONTRIBUTIONS, NET_WORTH_HISTORY, VALUE_BY_CLASS
from folio.operators.snapshot_sql import PRICES

HOLDING_RETURNS = "WITH" + PRICES + """,
entries AS (
  SELECT *, qty IS NOT NULL AND qty <> 0 AND txn_type IS DISTINCT FROM 'distribution reinvested' AS money
  FROM ledger
  WHERE name IS NOT NULL AND account_class IS NOT NULL AND unit_type IS NOT NULL AND unit_type <> 'dollars'
),
priced AS (
  SELECT e.*, CAST(e.qty AS DOUBLE) * CAST(p.unit_price AS DOUBLE) AS worth
  FROM entries e ASOF LEFT JOIN prices p ON e.name = p.name AND e.date >= p.date
),
totals AS (
  SELECT portfolio_id, name, account_class, unit_type, min(date) AS first_date,
         CAST(sum(coalesce(qty, 0)) AS DECIMAL(28,8)) AS qty,
         coalesce(sum(worth) FILTER (WHERE money AND qty > 0), 0) AS money_in,
         coalesce(-sum(worth) FILTER (WHERE money AND qty < 0), 0) AS money_out,
         count(*) FILTER (WHERE money AND worth IS NULL) AS unpriced_entries
  FROM priced GROUP BY ALL
),
valued AS (
  SELECT t.*, CASE WHEN qty = 0 THEN 0 ELSE CAST(qty AS DOUBLE) * CAST(p.unit_price AS DOUBLE) END AS current_value
  FROM totals t LEFT JOIN prices p ON p.name = t.name AND p.date = (SELECT l FROM latest)
)
SELECT *, CASE WHEN unpriced_entries = 0 AND money_in <> 0
          THEN (current_value + money_out - money_in) / money_in END AS simple_return
FROM valued"""

VALUE_CHANGES = f"""WITH history AS ({NET_WORTH_HISTORY}),
months AS (
  SELECT *, CAST(date_trunc('month', date) AS DATE) AS month, cash_accounts - coalesce(owed_cash, 0) AS saved
  FROM history WHERE net_worth IS NOT NULL AND cash_accounts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY portfolio_id, date_trunc('month', date) ORDER BY date DESC) = 1
),
changes AS (
  SELECT portfolio_id, month, lag(date) OVER w AS from_date, date AS to_date,
         net_worth - lag(net_worth) OVER w AS change, saved - lag(saved) OVER w AS bank_savings,
         contributions - lag(contributions) OVER w AS contributions,
         CAST(interest_paid - lag(interest_paid) OVER w AS DOUBLE) AS interest,
         principal_repaid - lag(principal_repaid) OVER w AS principal
  FROM months WINDOW w AS (PARTITION BY portfolio_id ORDER BY month)
)
SELECT *, change - bank_savings - contributions - interest - principal AS market_movement
FROM changes WHERE from_date IS NOT NULL"""

DEPOSIT_BENCHMARKS = f"""WITH valued AS ({VALUE_BY_CLASS}),
paid AS ({CUMULATIVE_CONTRIBUTIONS}),
deposits AS (
  SELECT portfolio_id, date, contributions - coalesce(lag(contributions) OVER (PARTITION BY portfolio_id ORDER BY date), 0) AS deposit
  FROM paid
)
SELECT v.portfolio_id, v.date, coalesce(sum(deposit * pow(1.05, (v.date - d.date) / 365.0)), 0) AS benchmark_5,
       coalesce(sum(deposit * pow(1.10, (v.date - d.date) / 365.0)), 0) AS benchmark_10
FROM valued v LEFT JOIN deposits d ON d.portfolio_id = v.portfolio_id AND d.date <= v.date
GROUP BY ALL"""


# Purchases and sales as stretches of one line of units, oldest first, joined where they overlap.
REALISED_GAINS = "WITH" + PRICES + """,
moves AS (
  SELECT portfolio_id, name, account_class, unit_type, date, sum(greatest(qty, 0)) AS came, sum(greatest(-qty, 0)) AS went
  FROM ledger
  WHERE date IS NOT NULL AND name <> 'cash' AND account_class IS NOT NULL AND unit_type IS NOT NULL AND qty <> 0
  GROUP BY ALL
),
priced AS (
  SELECT m.*, CAST(p.unit_price AS DOUBLE) AS price FROM moves m ASOF LEFT JOIN prices p ON m.name = p.name AND m.date >= p.date
),
totals AS (
  SELECT *, sum(came) OVER w AS came_to, sum(went) OVER w AS went_to
  FROM priced WINDOW w AS (PARTITION BY portfolio_id, name, account_class, unit_type ORDER BY date)
),
excess AS (
  SELECT *, max(greatest(went_to - came_to, 0)) OVER w AS excess
  FROM totals WINDOW w AS (PARTITION BY portfolio_id, name, account_class, unit_type ORDER BY date)
),
line AS (
  SELECT *, came_to - came AS came_from, went_to - excess AS sold_to, excess - coalesce(lag(excess) OVER w, 0) AS unmatched
  FROM excess WINDOW w AS (PARTITION BY portfolio_id, name, account_class, unit_type ORDER BY date)
),
sales AS (SELECT *, sold_to - went + unmatched AS sold_from FROM line WHERE went > 0),
costs AS (
  SELECT s.portfolio_id, s.name, s.account_class, s.unit_type, s.date,
         CASE WHEN count(*) = count(b.price)
              THEN sum(CAST(least(b.came_to, s.sold_to) - greatest(b.came_from, s.sold_from) AS DOUBLE) * b.price) END AS paid
  FROM sales s JOIN line b USING (portfolio_id, name, account_class, unit_type)
  WHERE b.came_from < s.sold_to AND b.came_to > s.sold_from AND b.came > 0 AND s.sold_to > s.sold_from
  GROUP BY ALL
)
SELECT s.portfolio_id, s.name, s.account_class, s.unit_type, s.date, s.went AS qty_out, s.unmatched AS unmatched_qty,
       CASE WHEN s.unmatched = s.went THEN 0 ELSE CAST(s.went - s.unmatched AS DOUBLE) * s.price END AS proceeds,
       CASE WHEN s.unmatched = s.went THEN 0 ELSE c.paid END AS cost, proceeds - cost AS gain
FROM sales s LEFT JOIN costs c USING (portfolio_id, name, account_class, unit_type, date)"""
