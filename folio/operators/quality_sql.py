"""Reference SQL (DuckDB) for the ledger checks."""

LEDGER_QUARANTINE = """WITH q AS (
  SELECT *, CASE WHEN date IS NULL THEN 'null_date' WHEN name IS NULL THEN 'null_name'
                 WHEN account_class IS NULL THEN 'null_account_class'
                 WHEN unit_type IS NULL THEN 'null_unit_type' END AS reason
  FROM ledger
)
SELECT * FROM q WHERE reason IS NOT NULL"""

REPEATED_LEDGER_ROWS = """WITH g AS (
  SELECT portfolio_id, date, name, account_class, unit_type, txn_type, qty, count(*) AS copies
  FROM ledger GROUP BY ALL
)
SELECT * FROM g WHERE copies >= 2"""
