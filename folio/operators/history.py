"""Savings, net worth, leverage and growth per portfolio and report date.

The inputs are bank rows, the ledger folded by holding and day, prices and loan balances.
They are stacked and dealt out once by groups of whole portfolios, where each holding is
valued on the days with a price and everything is merged per date; every running total,
forward fill and first value then comes from one window pass ordered by date. A portfolio
holds at most one row per day at that point, so no window group grows with the number of
ledger rows, and values, merge and windows share a single shuffle.

Where the numbers depend on order the rules are fixed here: bank cash and
contributions are carried forward over their own dates before owed-cash dates are
added (so on a price-only date they count as 0 and net worth dips), liabilities
match only their exact date, and interest counts only on report dates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.config import DEFAULT, ReportConfig
from folio.functions.columns import growth_curve, latest_date, safe_divide, times
from folio.operators.positions import CONFIG_COLUMNS, days_in, quarters_of, with_prices
from folio.operators.prices import price_key
from folio.schemas import MONEY

KEY = ["portfolio_id", "date"]


def _running(*part: str) -> Window:
    """The portfolio's days so far; ``part`` names the column that rows are dealt out by, if it is another."""
    return Window.partitionBy(*part, "portfolio_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)


def cash_totals(bank_balances: DataFrame) -> DataFrame:
    """Sum of all accounts' balances recorded per portfolio and date; no carry-forward."""
    return bank_balances.groupBy(*KEY).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("cash_accounts")
    )


def _priced_trades(entries: DataFrame, prices: DataFrame) -> DataFrame:
    """Buys, sells and sale proceeds of ``daily_entries``, worth at the same-day price.

    An unpriced trade is worth 0 but keeps its date.
    """
    trades = entries.filter(F.col("date").isNotNull() & F.col("traded").isNotNull()).select(*KEY, "name", "traded")
    return trades.join(prices, price_key(prices, "date", "name"), "left").select(
        *KEY, F.coalesce(times("traded", "unit_price"), F.lit(0.0)).alias("worth")
    )


def daily_contributions(entries: DataFrame, prices: DataFrame) -> DataFrame:
    """Money put in per portfolio and day: buys, sells and proceeds at same-day prices."""
    return _priced_trades(entries, prices).groupBy(*KEY).agg(F.sum("worth").alias("contributed"))


def cumulative_contributions(entries: DataFrame, prices: DataFrame) -> DataFrame:
    return daily_contributions(entries, prices).select(
        *KEY, F.sum("contributed").over(_running()).alias("contributions")
    )


def _dealt(holdings: DataFrame, prices: DataFrame, others: list[DataFrame], cfg: ReportConfig) -> DataFrame:
    """The days of ``holdings`` and ``others``, and again each holding on the days its asset has a price.

    Values and trades are at that day's price. Days before a portfolio's calendar starts are among them.
    """
    after_last = F.date_add(latest_date(prices), 1)
    classes = {name: i for i, name in enumerate(cfg.classes)}
    group = F.coalesce(*(F.when(F.col("account_class") == name, F.lit(i)) for name, i in classes.items()))
    # Lists of plain values, one for each field, take less space than a list of days with all fields.
    lists = {
        "start": F.col("days.date"),
        "until": F.transform("days", lambda d: F.when(d.held, d.next_date).otherwise(F.date_add(d.date, 1))),
        "held": F.col("days.held"),
        "held_qty": F.col("days.qty_cum").cast("array<double>"),
        "traded_qty": F.col("days.traded").cast("array<double>"),
        "interest": F.when(F.exists("days", lambda d: d.interest.isNotNull()), F.col("days.interest")),
    }
    rows = holdings.select("portfolio_id", "name", group.cast("byte").alias("class"), *(v.alias(k) for k, v in lists.items()))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [rows, *others])
    given = [c for c in stacked.columns if c not in ("name", "date", *lists)]
    start, end, quarter, day = (F.col(c) for c in ("start", "end", "quarter", "day"))
    # Without a quarter a row stands for itself, else for the days in the quarter with a price.
    itself = F.array(F.struct(F.coalesce("date", "start").alias("date"), F.lit(None).cast(MONEY).alias("unit_price")))
    valued = F.when(F.col("held") | F.col("traded_qty").isNotNull(), quarters_of(start, end))
    is_entry = quarter.isNull()
    return (
        with_prices(stacked, holdings, prices)
        .withColumn("is_cash", F.col("name") == cfg.cash_name)
        .select("part", *given, "date", "is_cash", "quarters", *list(lists)[1:], F.posexplode_outer("start").alias("at", "start"))
        .withColumns({name: F.col(name)[F.col("at")] for name in list(lists)[1:]})
        .withColumn("end", F.least(F.coalesce("until", after_last), after_last))
        .select("*", F.explode(F.concat(F.array(F.lit(None).cast("date")), F.coalesce(valued, F.array().cast("array<date>")))).alias("quarter"))
        .select("*", F.explode(F.when(is_entry, itself).otherwise(days_in(quarter))).alias("day"))
        .filter(is_entry | ((day.date >= start) & (day.date < end)))
        .select(
            "part",
            *given,
            "is_cash",
            day.date.alias("date"),
            F.when(is_entry, F.col("held")).alias("held"),
            F.when(is_entry, F.col("traded_qty").isNotNull()).alias("has_trade"),
            F.when(is_entry, F.col("interest")).alias("interest"),
            times("held_qty", "day.unit_price").alias("value"),
            F.when(day.date == start, times("traded_qty", "day.unit_price")).alias("worth"),
        )
    )


def report_frame(
    holdings: DataFrame,
    prices: DataFrame,
    bank_balances: DataFrame,
    config: DataFrame,
    loan_balances: DataFrame | None = None,
    cfg: ReportConfig = DEFAULT,
) -> DataFrame:
    """All daily series of each portfolio merged on one set of dates.

    The days of ``holdings`` (see ``by_holding``), their values and trades at the day's prices,
    bank rows and loan balances are stacked, dealt out by ``part`` (see ``with_prices``) and reduced to one row per date.
    Carries the forward-filled timeline columns
    (``cash_accounts``, ``contributions``, ``owed_cash``, null off the timeline),
    the class values, the day's liabilities and interest, the savings target, the
    portfolio's parameters and the flags ``in_timeline`` and ``in_values``.
    With ``loan_balances=None`` liabilities and interest are left out.
    """
    with_loans = loan_balances is not None
    with_interest = with_loans and cfg.interest_type is not None
    others = [
        bank_balances.select(*KEY, F.lit(True).alias("has_bank"), F.col("amount").alias("bank")),
        config.select(*CONFIG_COLUMNS).dropDuplicates(["portfolio_id"]),
    ]
    if with_loans:
        others.append(loan_balances.select(*KEY, F.col("amount").alias("loan")))

    def seen(flag: str):
        return F.coalesce(F.bool_or(flag), F.lit(False)).alias(flag)

    def value_of(cls: str):
        return F.sum(F.when(F.col("class") == cfg.classes.index(cls), F.col("value")))

    valued = {
        "index_value": value_of(cfg.index_class),
        "speculative_value": value_of(cfg.speculative_class),
        "leveraged_value": value_of(cfg.leveraged_class),
        "owed_cash": F.sum(F.when(F.col("is_cash"), F.col("value"))),
        "total_value": F.sum("value"),
    }
    daily = [
        seen("has_bank"),
        F.sum("bank").alias("bank_sum"),
        seen("held"),
        seen("has_trade"),
        F.sum("worth").alias("contributed"),
        *(total.alias(name) for name, total in valued.items()),
    ]
    if with_loans:
        daily.append(F.sum("loan").cast("double").alias("liabilities"))
    if with_interest:
        daily.append((-F.sum("interest")).alias("interest_day"))
    # Each portfolio has one row of parameters. Kept as plain columns, they let its days be summed without sorting all values.
    portfolio = Window.partitionBy("part", "portfolio_id")
    # Before the calendar starts, holdings are valued on days with an entry only.
    reported = F.col("held") | (F.col("date") >= F.col("calendar_start"))
    merged = (
        _dealt(holdings, prices, others, cfg)
        .groupBy("part", *KEY)
        .agg(*daily, *(F.max(c).alias(c) for c in CONFIG_COLUMNS[1:]))
        .sortWithinPartitions("part", *KEY)  # once for all windows
        .withColumns({c: F.max(c).over(portfolio) for c in CONFIG_COLUMNS[1:]})
        .filter(F.col("date").isNotNull())  # a row without a day belongs to no report date
        .withColumns({name: F.when(reported, F.col(name)) for name in valued})
        .withColumns({"in_values": F.col("total_value").isNotNull(), "has_cash": F.col("owed_cash").isNotNull()})
    )

    in_a = F.col("has_bank") | F.col("has_trade")
    in_timeline = in_a | F.col("has_cash")
    cash_day = F.when(F.col("has_bank"), F.coalesce(F.col("bank_sum"), F.lit(0)).cast("double"))
    first_saving = F.min(F.when(in_timeline, F.col("date"))).over(portfolio)
    target_days = F.datediff("date", first_saving)
    run = _running("part")
    return merged.select(
        "part",
        *KEY,
        "index_value",
        "speculative_value",
        "leveraged_value",
        *(["liabilities"] if with_loans else []),
        *(["interest_day"] if with_interest else []),
        F.when(in_a, F.coalesce(F.last(cash_day, ignorenulls=True).over(run), F.lit(0.0))).alias("cash_accounts"),
        F.when(in_a, F.coalesce(F.sum("contributed").over(run), F.lit(0.0))).alias("contributions"),
        "owed_cash",
        F.when(
            in_timeline,
            F.col("monthly_savings_target").cast("double") * target_days * F.lit(12.0) / F.lit(float(cfg.days_per_year)),
        ).alias("savings_target"),
        in_timeline.alias("in_timeline"),
        F.col("in_values"),
        *CONFIG_COLUMNS[1:],
    )


def savings_timeline(frame: DataFrame) -> DataFrame:
    """Bank totals and contributions carried forward, with owed cash, on one date set."""
    return frame.filter("in_timeline").select(*KEY, "cash_accounts", "contributions", "owed_cash")


def savings_target(frame: DataFrame) -> DataFrame:
    """Straight-line goal: monthly target x days x 12 / 365 from the first savings date."""
    return frame.filter("in_timeline").select(*KEY, "savings_target")


def _zero(col: str):
    return F.coalesce(F.col(col), F.lit(0.0))


def net_worth_rows(frame: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Report dates (timeline or valuation dates) with every derived column.

    Net worth is bank cash less owed cash plus the three class values less the
    liabilities of that exact date, so it is null where no loan balance was
    recorded. Interest counts only when dated on a report date and is truncated to
    whole dollars after accumulating; later columns use the truncated value.
    """
    rows = frame.filter(F.col("in_timeline") | F.col("in_values"))
    run = _running("part")
    liabilities = F.col("liabilities")
    net_worth = (
        _zero("cash_accounts")
        - _zero("owed_cash")
        + _zero("index_value")
        + _zero("speculative_value")
        + _zero("leveraged_value")
        - liabilities
    )
    interest_paid = F.sum(F.coalesce("interest_day", F.lit(0).cast("decimal(38,8)"))).over(run).cast("long")
    principal_repaid = F.when(
        liabilities > 0, F.col("loan_principal").cast("double") - liabilities
    ).otherwise(F.lit(0.0))
    step = rows.select(
        "*",
        net_worth.alias("net_worth"),
        interest_paid.alias("interest_paid"),
        principal_repaid.alias("principal_repaid"),
    )
    savings_total = (
        _zero("cash_accounts")
        + _zero("contributions")
        + F.col("interest_paid")
        + F.col("principal_repaid")
        - _zero("owed_cash")
    )
    leveraged_net = _zero("leveraged_value") - F.col("interest_paid")
    net_worth_zeroed = F.col("net_worth") - F.first("net_worth", ignorenulls=False).over(run)
    since_loan = F.datediff("date", "loan_start")
    low, high = cfg.loan_target_rates

    def target(rate: float):
        return F.when(F.col("loan_start").isNull(), F.lit(None).cast("double")).when(
            F.col("date") >= F.col("loan_start"), growth_curve(100.0, rate, since_loan, cfg.days_per_year)
        ).otherwise(F.lit(0.0))

    return step.select(
        "*",
        safe_divide(liabilities, F.col("net_worth") + liabilities).alias("lvr"),
        leveraged_net.alias("leveraged_net"),
        savings_total.alias("savings_total"),
        (savings_total - F.col("savings_offset").cast("double")).alias("savings_zeroed"),
        net_worth_zeroed.alias("net_worth_zeroed"),
        safe_divide(leveraged_net * F.lit(100.0), F.col("loan_principal")).alias("leveraged_index"),
        target(low).alias("leveraged_target_7"),
        target(high).alias("leveraged_target_10"),
    ).withColumn("capital_gain", F.col("net_worth_zeroed") - F.col("savings_zeroed"))


HISTORY_COLUMNS = [
    "portfolio_id",
    "date",
    "index_value",
    "speculative_value",
    "leveraged_value",
    "liabilities",
    "net_worth",
    "lvr",
    "principal_repaid",
    "interest_paid",
    "leveraged_net",
    "savings_total",
    "savings_zeroed",
    "cash_accounts",
    "contributions",
    "owed_cash",
    "savings_target",
    "net_worth_zeroed",
    "capital_gain",
    "leveraged_index",
    "leveraged_target_7",
    "leveraged_target_10",
]


HISTORY_SCHEMA = T.StructType(
    [T.StructField("portfolio_id", T.LongType()), T.StructField("date", T.DateType())]
    + [
        T.StructField(c, T.LongType() if c == "interest_paid" else T.DoubleType())
        for c in HISTORY_COLUMNS[2:]
    ]
)


def net_worth(rows: DataFrame) -> DataFrame:
    """The net worth and its zero-filled parts per report date."""
    return rows.select(
        *KEY,
        _zero("cash_accounts").alias("cash_accounts"),
        _zero("owed_cash").alias("owed_cash"),
        _zero("contributions").alias("contributions"),
        _zero("index_value").alias("index_value"),
        _zero("speculative_value").alias("speculative_value"),
        _zero("leveraged_value").alias("leveraged_value"),
        "liabilities",
        "net_worth",
    )


def net_worth_history(rows: DataFrame) -> DataFrame:
    """The full report, class values zero-filled and timeline columns as recorded."""
    return rows.select(
        *KEY,
        _zero("index_value").alias("index_value"),
        _zero("speculative_value").alias("speculative_value"),
        _zero("leveraged_value").alias("leveraged_value"),
        *HISTORY_COLUMNS[5:],
    )


UNLEVERAGED_COLUMNS = [
    "portfolio_id",
    "date",
    "index_value",
    "speculative_value",
    "net_worth",
    "cash_accounts",
    "contributions",
    "owed_cash",
    "savings_total",
    "savings_zeroed",
    "savings_target",
    "net_worth_zeroed",
    "capital_gain",
]


def unleveraged_history(frame: DataFrame) -> DataFrame:
    """The loan-free report: nothing zero-filled, so any missing part nulls a total."""
    rows = frame.filter(F.col("in_timeline") | F.col("in_values"))
    net_worth = F.col("cash_accounts") - F.col("owed_cash") + F.col("index_value") + F.col("speculative_value")
    savings_total = F.col("cash_accounts") + F.col("contributions") - F.col("owed_cash")
    savings_zeroed = savings_total - F.col("savings_offset").cast("double")
    zeroed = net_worth - F.first(net_worth, ignorenulls=False).over(_running("part"))
    return rows.select(
        *KEY,
        "index_value",
        "speculative_value",
        net_worth.alias("net_worth"),
        "cash_accounts",
        "contributions",
        "owed_cash",
        savings_total.alias("savings_total"),
        savings_zeroed.alias("savings_zeroed"),
        "savings_target",
        zeroed.alias("net_worth_zeroed"),
        (zeroed - savings_zeroed).alias("capital_gain"),
    )


def lost_interest_entries(ledger: DataFrame, rows: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Interest entries the interest total never sees: undated or off every report date."""
    return (
        ledger.filter(F.col("txn_type") == cfg.interest_type)
        .join(rows.select(*KEY), KEY, "left_anti")
        .select("portfolio_id", "date", "qty")
    )


def latest_portfolio_summary(history: DataFrame) -> DataFrame:
    """Each portfolio's latest report row with a known net worth."""
    latest = F.max_by(F.struct("net_worth", "lvr", "capital_gain", "savings_total"), "date")
    return (
        history.filter(F.col("net_worth").isNotNull())
        .groupBy("portfolio_id")
        .agg(F.max("date").alias("date"), latest.alias("s"))
        .select("portfolio_id", "date", "s.*")
    )


def top_portfolios_by_net_worth(summary: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` greatest current net worths, ties to the smaller portfolio id.

    The ordering and limit run as a distributed top-k; only ``k`` rows reach the
    final ranking step.
    """
    order = [F.col("net_worth").desc(), F.col("portfolio_id").asc()]
    top = summary.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "portfolio_id",
        "date",
        "net_worth",
    )


def monthly_net_worth(history: DataFrame) -> DataFrame:
    """Per portfolio and month: the last known net worth in the month and its date."""
    known = history.filter(F.col("net_worth").isNotNull()).withColumn("month", F.trunc("date", "month"))
    return (
        known.groupBy("portfolio_id", "month")
        .agg(F.max_by(F.struct("date", "net_worth"), "date").alias("s"))
        .select("portfolio_id", "month", "s.date", "s.net_worth")
    )


QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def net_worth_quantiles(summary: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of current net worth across portfolios.

    ``percentile_approx`` keeps a bounded sketch per partition; with the default
    accuracy the rank error is at most n / 10000.
    """
    qs = list(quantiles)
    return (
        summary.agg(F.percentile_approx("net_worth", qs, accuracy).alias("values"))
        .filter(F.col("values").isNotNull())
        .select(F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values").alias("net_worth"))))
    )
