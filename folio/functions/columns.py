"""Column expressions shared by the operators; all built-in, so they stay in codegen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.schemas import MONEY, SUM_MONEY


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def qty_or_zero(col: str | Column = "qty") -> Column:
    """A quantity where a missing value counts as 0 in sums."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, zero_money())


def sum_qty(col: str = "qty") -> Column:
    """Exact sum of a ``DECIMAL(18,8)`` column as ``DECIMAL(28,8)``, nulls counting 0."""
    return F.sum(qty_or_zero(col)).cast(SUM_MONEY)


def is_not(col: str, value: str) -> Column:
    """``col`` differs from ``value``; a null counts as different (it is kept)."""
    return ~F.col(col).eqNullSafe(F.lit(value))


def not_zero(col: str = "qty") -> Column:
    """Keeps null quantities and drops exact zeros."""
    return F.col(col).isNull() | (F.col(col) != 0)


def as_double(col: str | Column) -> Column:
    return (F.col(col) if isinstance(col, str) else col).cast("double")


def times(a: str | Column, b: str | Column) -> Column:
    """Product of two amounts as a double."""
    return as_double(a) * as_double(b)


# A decimal number; casts alone would also take suffixes such as the d of "2d".
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def to_number(col: Column) -> Column:
    """Text or JSON number to double; anything non-numeric, NaN or infinite is null."""
    text = col.cast("string")
    value = F.when(text.rlike(NUMBER), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Double division that is null, not an error, for a zero or null denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def growth_curve(principal: Column | float, rate: float, days: Column, days_per_year: int) -> Column:
    """``principal * (1 + rate) ^ (days / days_per_year)``."""
    base = principal if isinstance(principal, Column) else F.lit(float(principal))
    return base * F.pow(F.lit(1.0 + rate), days.cast("double") / F.lit(float(days_per_year)))


def latest_date(prices: DataFrame) -> Column:
    """The greatest price date, as a scalar subquery evaluated once per query."""
    return prices.select(F.max("date")).scalar()


def utc_day(moment: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.to_utc_timestamp(F.col(moment) if isinstance(moment, str) else moment, F.current_timezone()).cast("date")
