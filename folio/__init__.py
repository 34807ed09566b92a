"""Portfolio analytics on Spark.

Turns transaction ledgers, bank balances, loan balances and landed price-service
responses into holdings snapshots, price boards and net-worth histories for many
portfolios at once. Every operator is a function from DataFrames to a lazy
DataFrame; the jobs in :mod:`folio.plans.jobs` load the tables and compose them.
"""

from folio.config import ReportConfig

__all__ = ["ReportConfig"]
