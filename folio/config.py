"""Report parameters.

The defaults describe the conventions of the ledger sheets: which transaction type
is loan interest, which unit type marks money, which classes hold investments and
the growth curves the history is compared against. Per-portfolio values (host bank
account, loan principal and start, savings offset and target, calendar start) come
from the ``portfolio_settings`` table and fall back to the defaults here.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ReportConfig:
    # Ledger vocabulary.
    interest_type: str | None = "loan interest"
    contribution_types: tuple[str, ...] = ("buy", "sell", "proceeds from sale")
    reinvested_type: str = "distribution reinvested"
    cash_unit: str = "dollars"
    cash_name: str = "cash"
    bank_class: str = "savings"
    earmarked_classes: tuple[str, ...] = ("index", "speculative")
    index_class: str = "index"
    speculative_class: str = "speculative"
    leveraged_class: str = "leveraged"

    # Per-portfolio defaults, used where portfolio_settings has no value.
    host_account: str = "main account"
    savings_offset: float = 0.0
    monthly_savings_target: float = 2000.0

    # Comparison curves.
    benchmark_principal: float = 50000.0
    benchmark_rates: tuple[float, float] = (0.10, 0.05)
    loan_target_rates: tuple[float, float] = (0.07, 0.10)
    days_per_year: int = 365
    growth_range: tuple[float, float] = (0.01, 11.0)  # yearly factors tried for a portfolio's deposits

    # Price services: which asset_info rows each feed prices.
    local_exchange: str = "ASX"
    foreign_exchange: str = "NYSE"
    crypto_category: str = "crypto"
    fx_symbol: str = "AUDUSD"
    quote_currency: str = "AUD"

    @property
    def classes(self) -> tuple[str, str, str]:
        return (self.index_class, self.speculative_class, self.leveraged_class)


DEFAULT = ReportConfig()
