"""Reference SQL (DuckDB) for positions, valuation, savings and the net-worth history.

These follow the definitions step by step with a different method from the Spark
operators: positions are matched to price dates with an ``ASOF JOIN`` instead of
intervals, and the history is assembled from full outer joins instead of one
merged series.
"""

from folio.operators.snapshot_sql import HOLDINGS_SNAPSHOT, PRICES


def _positions(keep_interest: bool) -> str:
    interest = "" if keep_interest else "AND txn_type IS DISTINCT FROM 'loan interest'"
    return PRICES + f""",
rp_day AS (
  SELECT portfolio_id, date, name, account_class, unit_type,
         CAST(sum(coalesce(qty, 0)) AS DECIMAL(28,8)) AS qty
  FROM ledger
  WHERE date IS NOT NULL AND name IS NOT NULL AND account_class IS NOT NULL AND unit_type IS NOT NULL
    {interest}
  GROUP BY ALL
),
rp AS (
  SELECT *, CAST(sum(qty) OVER (PARTITION BY portfolio_id, name, account_class, unit_type ORDER BY date)
                 AS DECIMAL(28,8)) AS qty_cum
  FROM rp_day
),
ids AS (
  SELECT portfolio_id FROM ledger UNION SELECT portfolio_id FROM bank_balances
  UNION SELECT portfolio_id FROM loan_balances UNION SELECT portfolio_id FROM portfolio_settings
),
cfg AS (
  SELECT i.portfolio_id, coalesce(s.host_account, 'main account') AS host_account,
         s.loan_principal, s.loan_start,
         CAST(coalesce(s.savings_offset, 0) AS DECIMAL(18,8)) AS savings_offset,
         CAST(coalesce(s.monthly_savings_target, 2000) AS DECIMAL(18,8)) AS monthly_savings_target,
         coalesce(s.calendar_start, (SELECT min(r.date) FROM rp r WHERE r.portfolio_id = i.portfolio_id))
           AS calendar_start
  FROM ids i LEFT JOIN portfolio_settings s USING (portfolio_id)
),
cal AS (
  SELECT portfolio_id, CAST(unnest(generate_series(calendar_start, (SELECT l FROM latest), INTERVAL 1 DAY)) AS DATE) AS date
  FROM cfg WHERE calendar_start IS NOT NULL AND calendar_start <= (SELECT l FROM latest)
  UNION
  SELECT r.portfolio_id, r.date FROM rp r JOIN cfg c USING (portfolio_id)
  WHERE r.date < c.calendar_start OR r.date > (SELECT l FROM latest) OR (SELECT l FROM latest) IS NULL
),
holdings AS (
  SELECT portfolio_id, name, account_class, unit_type, min(date) AS first_date FROM rp GROUP BY ALL
),
priced_days AS (
  SELECT h.portfolio_id, h.name, h.account_class, h.unit_type, p.date, p.unit_price
  FROM holdings h JOIN prices p ON p.name = h.name AND p.date >= h.first_date
  WHERE EXISTS (SELECT 1 FROM cal c WHERE c.portfolio_id = h.portfolio_id AND c.date = p.date)
),
mv AS (
  SELECT d.portfolio_id, d.date, d.name, d.account_class, d.unit_type, r.qty_cum, d.unit_price,
         CAST(r.qty_cum AS DOUBLE) * CAST(d.unit_price AS DOUBLE) AS market_value
  FROM priced_days d ASOF JOIN rp r
    ON r.portfolio_id = d.portfolio_id AND r.name = d.name AND r.account_class = d.account_class
   AND r.unit_type = d.unit_type AND d.date >= r.date
)"""


def _history(keep_interest: bool) -> str:
    return _positions(keep_interest) + """,
ct AS (
  SELECT portfolio_id, date, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS cash FROM bank_balances GROUP BY ALL
),
trades AS (
  SELECT l.portfolio_id, l.date,
         coalesce(CAST(l.qty AS DOUBLE) * CAST(p.unit_price AS DOUBLE), 0) AS worth
  FROM ledger l LEFT JOIN prices p ON p.date = l.date AND p.name = l.name
  WHERE l.date IS NOT NULL AND l.txn_type IN ('buy', 'sell', 'proceeds from sale')
),
cc_day AS (SELECT portfolio_id, date, sum(worth) AS worth FROM trades GROUP BY ALL),
cc AS (
  SELECT portfolio_id, date, sum(worth) OVER (PARTITION BY portfolio_id ORDER BY date) AS contributions
  FROM cc_day
),
a AS (
  SELECT coalesce(ct.portfolio_id, cc.portfolio_id) AS portfolio_id, coalesce(ct.date, cc.date) AS date,
         ct.cash, cc.contributions
  FROM ct FULL JOIN cc ON ct.portfolio_id = cc.portfolio_id AND ct.date = cc.date
),
af AS (
  SELECT portfolio_id, date,
         coalesce(last_value(cash IGNORE NULLS) OVER w, 0) AS cash_accounts,
         coalesce(last_value(contributions IGNORE NULLS) OVER w, 0) AS contributions
  FROM a WINDOW w AS (PARTITION BY portfolio_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
owed AS (
  SELECT portfolio_id, date, sum(market_value) AS owed_cash FROM mv WHERE name = 'cash' GROUP BY ALL
),
tl AS (
  SELECT coalesce(af.portfolio_id, o.portfolio_id) AS portfolio_id, coalesce(af.date, o.date) AS date,
         af.cash_accounts, af.contributions, o.owed_cash
  FROM af FULL JOIN owed o ON af.portfolio_id = o.portfolio_id AND af.date = o.date
),
tl_target AS (
  SELECT tl.*, CAST(c.monthly_savings_target AS DOUBLE)
           * (tl.date - min(tl.date) OVER (PARTITION BY tl.portfolio_id)) * 12.0 / 365 AS savings_target
  FROM tl JOIN cfg c USING (portfolio_id)
),
vbc AS (
  SELECT portfolio_id, date,
         sum(CASE WHEN account_class = 'index' THEN market_value END) AS index_value,
         sum(CASE WHEN account_class = 'speculative' THEN market_value END) AS speculative_value,
         sum(CASE WHEN account_class = 'leveraged' THEN market_value END) AS leveraged_value
  FROM mv GROUP BY ALL
),
nw0 AS (
  SELECT coalesce(t.portfolio_id, v.portfolio_id) AS portfolio_id, coalesce(t.date, v.date) AS date,
         t.cash_accounts, t.contributions, t.owed_cash, t.savings_target,
         v.index_value, v.speculative_value, v.leveraged_value
  FROM tl_target t FULL JOIN vbc v ON t.portfolio_id = v.portfolio_id AND t.date = v.date
)"""


LEVERAGED_ROWS = _history(False) + """,
liab AS (SELECT portfolio_id, date, CAST(sum(amount) AS DOUBLE) AS liabilities FROM loan_balances GROUP BY ALL),
intr AS (
  SELECT portfolio_id, date, -sum(coalesce(qty, 0)) AS interest_day
  FROM ledger WHERE txn_type = 'loan interest' AND date IS NOT NULL GROUP BY ALL
),
nw1 AS (
  SELECT nw0.*, l.liabilities,
         coalesce(cash_accounts, 0) - coalesce(owed_cash, 0) + coalesce(index_value, 0)
           + coalesce(speculative_value, 0) + coalesce(leveraged_value, 0) - l.liabilities AS net_worth,
         CAST(trunc(sum(coalesce(i.interest_day, 0)) OVER (PARTITION BY nw0.portfolio_id ORDER BY nw0.date)) AS BIGINT)
           AS interest_paid,
         c.loan_principal, c.loan_start, c.savings_offset
  FROM nw0
  LEFT JOIN liab l USING (portfolio_id, date)
  LEFT JOIN intr i USING (portfolio_id, date)
  LEFT JOIN cfg c USING (portfolio_id)
),
nw2 AS (
  SELECT *,
         CASE WHEN liabilities > 0 THEN CAST(loan_principal AS DOUBLE) - liabilities ELSE 0 END AS principal_repaid,
         coalesce(leveraged_value, 0) - interest_paid AS leveraged_net
  FROM nw1
),
nw3 AS (
  SELECT *,
         coalesce(cash_accounts, 0) + coalesce(contributions, 0) + interest_paid + principal_repaid
           - coalesce(owed_cash, 0) AS savings_total,
         net_worth - first_value(net_worth) OVER (PARTITION BY portfolio_id ORDER BY date) AS net_worth_zeroed
  FROM nw2
),
history AS (
  SELECT portfolio_id, date,
         CAST(coalesce(index_value, 0) AS DOUBLE) AS index_value,
         CAST(coalesce(speculative_value, 0) AS DOUBLE) AS speculative_value,
         CAST(coalesce(leveraged_value, 0) AS DOUBLE) AS leveraged_value,
         liabilities, net_worth,
         liabilities / nullif(net_worth + liabilities, 0) AS lvr,
         CAST(principal_repaid AS DOUBLE) AS principal_repaid, interest_paid,
         CAST(leveraged_net AS DOUBLE) AS leveraged_net,
         CAST(savings_total AS DOUBLE) AS savings_total,
         CAST(savings_total - CAST(savings_offset AS DOUBLE) AS DOUBLE) AS savings_zeroed,
         CAST(cash_accounts AS DOUBLE) AS cash_accounts, CAST(contributions AS DOUBLE) AS contributions,
         CAST(owed_cash AS DOUBLE) AS owed_cash, CAST(savings_target AS DOUBLE) AS savings_target,
         net_worth_zeroed,
         net_worth_zeroed - (savings_total - CAST(savings_offset AS DOUBLE)) AS capital_gain,
         leveraged_net * 100.0 / nullif(CAST(loan_principal AS DOUBLE), 0) AS leveraged_index,
         CASE WHEN loan_start IS NULL THEN NULL WHEN date >= loan_start
              THEN 100 * pow(1.07, (date - loan_start) / 365.0) ELSE 0 END AS leveraged_target_7,
         CASE WHEN loan_start IS NULL THEN NULL WHEN date >= loan_start
              THEN 100 * pow(1.10, (date - loan_start) / 365.0) ELSE 0 END AS leveraged_target_10
  FROM nw3
)"""


def _leveraged(select: str) -> str:
    return "WITH" + LEVERAGED_ROWS + "\n" + select


RUNNING_POSITIONS = "WITH" + _positions(False) + "\nSELECT portfolio_id, date, name, account_class, unit_type, qty, qty_cum FROM rp"
PORTFOLIO_CONFIG = "WITH" + _positions(False) + "\nSELECT * FROM cfg"
HOLDING_CALENDAR = "WITH" + _positions(False) + "\nSELECT * FROM cal"
MARKET_VALUES = "WITH" + _positions(False) + "\nSELECT * FROM mv"
DAILY_HOLDINGS = "WITH" + _positions(False) + """
SELECT c.portfolio_id, c.date, r.name, r.account_class, r.unit_type, r.qty_cum
FROM (SELECT h.*, c.date FROM holdings h JOIN cal c ON c.portfolio_id = h.portfolio_id AND c.date >= h.first_date) c
ASOF JOIN rp r ON r.portfolio_id = c.portfolio_id AND r.name = c.name AND r.account_class = c.account_class
  AND r.unit_type = c.unit_type AND c.date >= r.date"""
VALUE_BY_ASSET = "WITH" + _positions(False) + "\nSELECT portfolio_id, date, name, avg(market_value) AS mean_value FROM mv GROUP BY ALL"
VALUE_BY_ASSET_TOTAL = "WITH" + _positions(False) + "\nSELECT portfolio_id, date, name, sum(market_value) AS total_value FROM mv GROUP BY ALL"
VALUE_BY_CLASS = "WITH" + _history(False) + "\nSELECT * FROM vbc"
OWED_CASH = "WITH" + _history(False) + "\nSELECT * FROM owed"
COMPOUND_BENCHMARKS = "WITH" + _history(False) + """
SELECT portfolio_id, date,
       50000 * pow(1.10, (date - min(date) OVER (PARTITION BY portfolio_id)) / 365.0) AS benchmark_10,
       50000 * pow(1.05, (date - min(date) OVER (PARTITION BY portfolio_id)) / 365.0) AS benchmark_5
FROM vbc"""
CASH_TOTALS = "WITH" + _history(False) + "\nSELECT portfolio_id, date, cash AS cash_accounts FROM ct"
CUMULATIVE_CONTRIBUTIONS = "WITH" + _history(False) + "\nSELECT * FROM cc"
SAVINGS_TIMELINE = "WITH" + _history(False) + "\nSELECT * FROM tl"
SAVINGS_TARGET = "WITH" + _history(False) + "\nSELECT portfolio_id, date, savings_target FROM tl_target"

NET_WORTH = _leveraged("""SELECT portfolio_id, date,
  CAST(coalesce(cash_accounts, 0) AS DOUBLE) AS cash_accounts, CAST(coalesce(owed_cash, 0) AS DOUBLE) AS owed_cash,
  CAST(coalesce(contributions, 0) AS DOUBLE) AS contributions, CAST(coalesce(index_value, 0) AS DOUBLE) AS index_value,
  CAST(coalesce(speculative_value, 0) AS DOUBLE) AS speculative_value,
  CAST(coalesce(leveraged_value, 0) AS DOUBLE) AS leveraged_value, liabilities, net_worth
FROM nw1""")
NET_WORTH_HISTORY = _leveraged("SELECT * FROM history")
LOAN_TO_VALUE = _leveraged("SELECT portfolio_id, date, lvr FROM history")
PRINCIPAL_REPAID = _leveraged("SELECT portfolio_id, date, principal_repaid FROM history")
CUMULATIVE_INTEREST = _leveraged("SELECT portfolio_id, date, interest_paid FROM history")
LEVERAGED_NET = _leveraged("SELECT portfolio_id, date, leveraged_net FROM history")
SAVINGS_TOTAL = _leveraged("SELECT portfolio_id, date, savings_total, savings_zeroed FROM history")
GROWTH_ATTRIBUTION = _leveraged("SELECT portfolio_id, date, net_worth_zeroed, capital_gain FROM history")
LEVERAGED_INDEX = _leveraged("SELECT portfolio_id, date, leveraged_index FROM history")
LEVERAGED_TARGETS = _leveraged("SELECT portfolio_id, date, leveraged_target_7, leveraged_target_10 FROM history")
LOST_INTEREST_ENTRIES = _leveraged("""SELECT l.portfolio_id, l.date, l.qty FROM ledger l
WHERE l.txn_type = 'loan interest'
  AND NOT EXISTS (SELECT 1 FROM history h WHERE h.portfolio_id = l.portfolio_id AND h.date = l.date)""")
LATEST_PORTFOLIO_SUMMARY = _leveraged("""SELECT portfolio_id, date, net_worth, lvr, capital_gain, savings_total
FROM history WHERE net_worth IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY date DESC) = 1""")
TOP_PORTFOLIOS_BY_NET_WORTH = _leveraged("""SELECT CAST(row_number() OVER (ORDER BY net_worth DESC, portfolio_id) AS INTEGER) AS rank,
  portfolio_id, date, net_worth
FROM (SELECT * FROM history WHERE net_worth IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY date DESC) = 1)
ORDER BY net_worth DESC, portfolio_id LIMIT 100""")
MONTHLY_NET_WORTH = _leveraged("""SELECT portfolio_id, CAST(date_trunc('month', date) AS DATE) AS month, date, net_worth
FROM history WHERE net_worth IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY portfolio_id, date_trunc('month', date) ORDER BY date DESC) = 1""")

UNLEVERAGED_HISTORY = "WITH" + _history(True) + """
SELECT n.portfolio_id, n.date, index_value, speculative_value,
       cash_accounts - owed_cash + index_value + speculative_value AS net_worth,
       CAST(cash_accounts AS DOUBLE) AS cash_accounts, CAST(contributions AS DOUBLE) AS contributions,
       owed_cash,
       cash_accounts + contributions - owed_cash AS savings_total,
       cash_accounts + contributions - owed_cash - CAST(c.savings_offset AS DOUBLE) AS savings_zeroed,
       savings_target,
       (cash_accounts - owed_cash + index_value + speculative_value)
         - first_value(cash_accounts - owed_cash + index_value + speculative_value)
           OVER (PARTITION BY n.portfolio_id ORDER BY n.date) AS net_worth_zeroed,
       (cash_accounts - owed_cash + index_value + speculative_value)
         - first_value(cash_accounts - owed_cash + index_value + speculative_value)
           OVER (PARTITION BY n.portfolio_id ORDER BY n.date)
         - (cash_accounts + contributions - owed_cash - CAST(c.savings_offset AS DOUBLE)) AS capital_gain
FROM nw0 n JOIN cfg c USING (portfolio_id)"""

# The report writers and the incremental history return the rows of the reports they maintain.
NET_WORTH_HISTORY_REPORT = NET_WORTH_HISTORY
HISTORY_REFRESH_AFTER_RESTART = NET_WORTH_HISTORY
UNLEVERAGED_HISTORY_REPORT = UNLEVERAGED_HISTORY

LEDGER_POSITION_STREAM = """WITH rows AS (
  SELECT * FROM ledger
  WHERE date IS NOT NULL AND name IS NOT NULL AND account_class IS NOT NULL AND unit_type IS NOT NULL
    AND txn_type IS DISTINCT FROM 'loan interest'
)
SELECT portfolio_id, name, account_class, unit_type, CAST(sum(coalesce(qty, 0)) AS DECIMAL(28,8)) AS qty,
       max(date) AS last_date
FROM rows GROUP BY ALL"""

BALANCE_SHEET_RUN = (
    "WITH snap AS ("
    + HOLDINGS_SNAPSHOT.replace("WITH", "WITH", 1)
    + "), hist AS ("
    + NET_WORTH_HISTORY
    + """),
s AS (SELECT portfolio_id, count(*) AS snapshot_rows FROM snap GROUP BY ALL),
h AS (SELECT portfolio_id, count(*) AS history_rows FROM hist GROUP BY ALL)
SELECT coalesce(s.portfolio_id, h.portfolio_id) AS portfolio_id,
       coalesce(s.snapshot_rows, 0) AS snapshot_rows, coalesce(h.history_rows, 0) AS history_rows
FROM s FULL JOIN h ON s.portfolio_id = h.portfolio_id"""
)
