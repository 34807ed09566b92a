"""What holdings and deposits have earned, and why net worth changes."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

import folio
from folio.config import DEFAULT, ReportConfig
from folio.functions.columns import growth_curve, is_not, latest_date, safe_divide, sum_qty, times
from folio.functions.growth import growth_factor
from folio.operators.history import daily_contributions
from folio.operators.positions import HOLDING
from folio.schemas import SUM_MONEY
from folio.session import materialize, ship_packages


def _prices_in_force(days: DataFrame, prices: DataFrame) -> DataFrame:
    """``name, date, price`` for every (name, date) of ``days``: the name's latest price until then.

    Both sides have one row per name and day, which bounds the window of any name.
    """
    dated = days.select("name", "date", F.lit(None).cast("decimal(18,8)").alias("unit_price")).unionByName(
        prices.select("name", "date", "unit_price")
    ).groupBy("name", "date").agg(F.max("unit_price").alias("unit_price"))
    until = Window.partitionBy("name").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return dated.select("name", "date", F.last("unit_price", ignorenulls=True).over(until).alias("price"))


def holding_returns(ledger: DataFrame, prices: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per holding: money put in and taken out, its current value and the simple return.

    Every entry with a quantity moves money, at the latest price until its day, except
    reinvested distributions, which are return. Entries without such a price or without a
    date are counted in ``unpriced_entries`` and leave the return unknown.
    """
    money = (F.col("qty") != 0) & is_not("txn_type", cfg.reinvested_type)
    daily = materialize(
        ledger.filter(
            F.col("name").isNotNull() & F.col("account_class").isNotNull() & (F.col("unit_type") != cfg.cash_unit)
        ).groupBy(*HOLDING, "date").agg(
            sum_qty().alias("qty"),
            F.sum(F.when(money & (F.col("qty") > 0), F.col("qty"))).alias("bought"),
            F.sum(F.when(money & (F.col("qty") < 0), -F.col("qty"))).alias("sold"),
            F.count_if(money).alias("entries"),
        )
    )
    days = daily.filter(F.col("date").isNotNull()).select("name", "date").distinct()
    totals = daily.join(_prices_in_force(days, prices), ["name", "date"], "left").groupBy(*HOLDING).agg(
        F.min("date").alias("first_date"),
        F.sum("qty").cast(SUM_MONEY).alias("qty"),
        F.coalesce(F.sum(times("bought", "price")), F.lit(0.0)).alias("money_in"),
        F.coalesce(F.sum(times("sold", "price")), F.lit(0.0)).alias("money_out"),
        F.coalesce(F.sum(F.when(F.col("price").isNull(), F.col("entries"))), F.lit(0)).alias("unpriced_entries"),
    )
    now = prices.filter(F.col("date") == latest_date(prices)).select("name", F.col("unit_price").alias("price"))
    value = F.when(F.col("qty") == 0, F.lit(0.0)).otherwise(times("qty", "price"))
    gain = F.col("current_value") + F.col("money_out") - F.col("money_in")
    return totals.join(now, "name", "left").withColumn("current_value", value).select(
        *HOLDING, "first_date", "qty", "money_in", "money_out", "unpriced_entries", "current_value",
        F.when(F.col("unpriced_entries") == 0, safe_divide(gain, F.col("money_in"))).alias("simple_return"),
    )


def realised_gains(ledger: DataFrame, prices: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """What was gained each time units left a holding, the oldest units first.

    One row per holding and day with units going out. Units that the holding doesn't have
    are ``unmatched`` and earn nothing. Worth is the name's latest price until the day.

    All units that a holding ever gets stand in one line, oldest first, and each sale takes the
    next ones. Purchases and sales both mark where on the line they end, so the stretch between
    two neighbouring marks belongs to one purchase and one sale.
    """
    qty = F.col("qty")
    daily = materialize(
        ledger.dropna(subset=[*HOLDING, "date"]).filter((F.col("name") != cfg.cash_name) & (qty != 0))
        .groupBy(*HOLDING, "date")
        .agg(
            F.sum(F.greatest(qty, F.lit(0))).cast(SUM_MONEY).alias("came"),
            F.sum(F.greatest(-qty, F.lit(0))).cast(SUM_MONEY).alias("went"),
        )
    )
    by_day = Window.partitionBy(*HOLDING).orderBy("date")
    until = by_day.rowsBetween(Window.unboundedPreceding, 0)
    # What has gone out in excess of all that came in, at its highest so far, was never matched.
    flows = (
        daily.join(_prices_in_force(daily.select("name", "date").distinct(), prices), ["name", "date"], "left")
        # Sums are cut to their real size: on wider decimals, differences would lose digits.
        .withColumns({f"all_{side}": F.sum(side).over(until).cast(SUM_MONEY) for side in ("came", "went")})
        .withColumn("all_unmatched", F.max(F.greatest(F.col("all_went") - F.col("all_came"), F.lit(0))).over(until))
        .withColumn("unmatched", F.col("all_unmatched") - F.lag("all_unmatched", 1).over(by_day))
        .withColumn("unmatched", F.coalesce("unmatched", "all_unmatched"))
    )
    is_sale = F.col("is_sale")
    marks = flows.withColumn("is_sale", F.explode(F.array(F.lit(False), F.lit(True)))).filter(
        F.when(is_sale, F.col("went")).otherwise(F.col("came")) > 0
    ).select(
        *HOLDING, "date", "is_sale",
        F.when(is_sale, F.col("all_went") - F.col("all_unmatched")).otherwise(F.col("all_came")).alias("mark"),
        F.when(~is_sale, F.struct("price")).alias("lot"),
        F.when(is_sale, F.struct("date", "went", "unmatched", "price")).alias("sale"),
    )
    # Read from the end of the line, the purchase and the sale seen last are those of the stretch before a mark.
    back = Window.partitionBy(*HOLDING).orderBy(F.desc("mark"), F.desc("date"), F.desc("is_sale"))
    seen = back.rowsBetween(Window.unboundedPreceding, 0)
    stretches = marks.select(
        *HOLDING,
        (F.col("mark") - F.coalesce(F.lead("mark").over(back), F.lit(0))).alias("units"),
        F.last("lot", ignorenulls=True).over(seen).alias("lot"),
        F.last("sale", ignorenulls=True).over(seen).alias("sale"),
    ).filter(F.col("sale").isNotNull())
    unpriced = F.count_if((F.col("units") > 0) & F.col("lot.price").isNull())
    sales = stretches.groupBy(*HOLDING, "sale").agg(
        F.when(unpriced == 0, F.coalesce(F.sum(times("units", "lot.price")), F.lit(0.0))).alias("cost")
    )
    matched = F.col("sale.went") - F.col("sale.unmatched")
    proceeds = F.when(matched == 0, F.lit(0.0)).otherwise(times(matched, "sale.price"))
    return sales.select(
        *HOLDING,
        "sale.date",
        F.col("sale.went").alias("qty_out"),
        F.col("sale.unmatched").cast(SUM_MONEY).alias("unmatched_qty"),
        proceeds.alias("proceeds"),
        "cost",
        (proceeds - F.col("cost")).alias("gain"),
    )


def value_changes(history: DataFrame) -> DataFrame:
    """Each month's change in net worth, split into what was saved, paid off and earned.

    Compares a portfolio's last complete report row of a month with that of its previous
    month that has one. What savings, contributions, interest and principal leave
    unexplained is the movement of the market.
    """
    parts = ["net_worth", "bank_savings", "contributions", "interest_paid", "principal_repaid"]
    last = (
        history.filter(F.col("net_worth").isNotNull() & F.col("cash_accounts").isNotNull())
        .withColumn("bank_savings", F.col("cash_accounts") - F.coalesce("owed_cash", F.lit(0.0)))
        .groupBy("portfolio_id", F.trunc("date", "month").alias("month"))
        .agg(F.max_by(F.struct("date", *parts), "date").alias("now"))
        .withColumn("before", F.lag("now").over(Window.partitionBy("portfolio_id").orderBy("month")))
        .filter(F.col("before").isNotNull())
    )
    change, savings, contributions, interest, principal = (
        (F.col(f"now.{p}") - F.col(f"before.{p}")).cast("double") for p in parts
    )
    return last.select(
        "portfolio_id",
        "month",
        F.col("before.date").alias("from_date"),
        F.col("now.date").alias("to_date"),
        change.alias("change"),
        savings.alias("bank_savings"),
        contributions.alias("contributions"),
        interest.alias("interest"),
        principal.alias("principal"),
        (change - savings - contributions - interest - principal).alias("market_movement"),
    )


def deposit_benchmarks(
    by_class: DataFrame, entries: DataFrame, prices: DataFrame, cfg: ReportConfig = DEFAULT
) -> DataFrame:
    """What a portfolio's own deposits would be worth on each valuation date at fixed yearly growth.

    A deposit of day d is worth ``deposit * g^((t - d) / year)`` on day t. Discounted to the
    portfolio's first day, deposits add up in one running sum, which then grows to day t.
    """
    days = (
        daily_contributions(entries, prices).select("portfolio_id", "date", "contributed", F.lit(False).alias("valued"))
        .unionByName(by_class.select("portfolio_id", "date", F.lit(0.0).alias("contributed"), F.lit(True).alias("valued")))
        .groupBy("portfolio_id", "date").agg(F.sum("contributed").alias("deposit"), F.max("valued").alias("valued"))
    )
    own = Window.partitionBy("portfolio_id")
    running = own.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("age", F.datediff("date", F.min("date").over(own)))

    def worth(rate: float):
        discounted = growth_curve(F.col("deposit"), rate, -F.col("age"), cfg.days_per_year)
        return growth_curve(F.sum(discounted).over(running), rate, F.col("age"), cfg.days_per_year)

    high, low = cfg.benchmark_rates
    return days.select(
        "portfolio_id", "date", "valued", worth(low).alias("benchmark_5"), worth(high).alias("benchmark_10")
    ).filter("valued").drop("valued")


def deposit_growth_rate(
    by_class: DataFrame, entries: DataFrame, prices: DataFrame, cfg: ReportConfig = DEFAULT
) -> DataFrame:
    """Each portfolio's latest value, and the yearly growth at which its own deposits would have reached it.

    1.07 means 7 % a year. Growth is null where no factor in ``cfg.growth_range`` leads to the
    value, or any does; of several, it is the one closest to 1. A portfolio has at most one
    deposit per day, so its deposits fit into one row.
    """
    ship_packages(by_class.sparkSession, folio)
    least, most = cfg.growth_range

    @F.pandas_udf("double")
    def growth(deposits: pd.Series, years: pd.Series, value: pd.Series) -> pd.Series:
        found = (growth_factor(d, y, v, least, most) for d, y, v in zip(deposits, years, value))
        return pd.Series(found, index=value.index, dtype="Float64")

    classes = [F.coalesce(f"{c}_value", F.lit(0.0)) for c in ("index", "speculative", "leveraged")]
    latest = by_class.groupBy("portfolio_id").agg(
        F.max("date").alias("date"), F.max_by(classes[0] + classes[1] + classes[2], "date").alias("value")
    )
    paid = daily_contributions(entries, prices).select("portfolio_id", F.col("date").alias("paid_on"), "contributed")
    years = F.datediff("date", "paid_on") / F.lit(float(cfg.days_per_year))
    return (
        latest.join(paid, "portfolio_id", "left")
        .groupBy("portfolio_id", "date", "value")
        .agg(F.sort_array(F.collect_list(F.when(years >= 0, F.struct(years.alias("years"), "contributed")))).alias("paid"))
        .select("portfolio_id", "date", "value", growth("paid.contributed", "paid.years", "value").alias("yearly_growth"))
    )
