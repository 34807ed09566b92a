"""Incremental jobs on Structured Streaming.

Sources are file streams over landing folders (or a single landed file); progress
lives in a checkpoint under the cluster's shared folder, so a stopped job resumes
where it stopped and a replayed micro-batch is harmless:

* ``ledger positions``: a streaming aggregation keyed by holding; its state holds
  one row per holding, so back-dated entries simply update their holding.
* ``price board``: the greatest quote candidate per (kind, feed, code) is kept in
  state, which makes arrival order irrelevant; the board is assembled from those
  maxima each micro-batch. Rejected responses go to an append-only quarantine.
* ``history refresh``: every micro-batch names the portfolios whose inputs changed
  (all of them when prices change); only these are recomputed from the complete
  tables and written.

Positions and histories are tables kept by key (see :mod:`folio.sinks.versioned`): a batch
writes the holdings or portfolios that changed, nothing else. A retried batch writes the
same rows again as the newest ones.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio import schemas
from folio.config import DEFAULT, ReportConfig
from folio.functions.columns import is_not, sum_qty, utc_day
from folio.operators import pricing as Q
from folio.operators.history import HISTORY_SCHEMA
from folio.operators.positions import HOLDING
from folio.session import materialize, stored
from folio.sinks.versioned import compact, merge_version, read_current, write_version
from folio.sources import feeds
from folio.sources.tables import Tables


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as is, a single file as a one-file glob."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(spark, path))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Ledger positions -------------------------------------------------------------


POSITION_SCHEMA = "portfolio_id BIGINT, name STRING, account_class STRING, unit_type STRING, qty DECIMAL(28,8), last_date DATE"


def ledger_positions(ledger: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Current quantity and last entry date per holding; works on a stream or a table."""
    rows = ledger.filter(
        F.col("date").isNotNull()
        & F.col("name").isNotNull()
        & F.col("account_class").isNotNull()
        & F.col("unit_type").isNotNull()
    )
    if cfg.interest_type is not None:
        rows = rows.filter(is_not("txn_type", cfg.interest_type))
    return rows.groupBy("portfolio_id", "name", "account_class", "unit_type").agg(
        sum_qty().alias("qty"), F.max("date").alias("last_date")
    )


def run_ledger_positions(
    spark: SparkSession, ledger_path: str, out_dir: str, checkpoint_dir: str, max_files: int | None = None
) -> DataFrame:
    """Process every ledger file landed so far, then return the current positions.

    Each batch writes only the holdings with new entries.
    """
    positions = ledger_positions(read_stream(spark, ledger_path, schemas.LEDGER, max_files))

    def publish(batch: DataFrame, batch_id: int) -> None:
        merge_version(batch, out_dir, HOLDING)

    query = (
        positions.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    compact(spark, out_dir, POSITION_SCHEMA, HOLDING)
    return read_current(spark, out_dir, POSITION_SCHEMA, HOLDING)


# Price board ---------------------------------------------------------------------


BOARD_SCHEMA = "date DATE, name STRING, unit_price DOUBLE"
QUARANTINE_SCHEMA = "feed STRING, symbol STRING, fetched_at TIMESTAMP, reason STRING"


def run_price_board(
    spark: SparkSession,
    feeds_path: str,
    asset_info: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    as_of=None,
    max_files: int | None = None,
    cfg: ReportConfig = DEFAULT,
) -> DataFrame:
    """Keep the price board current from a stream of landed responses; return it.

    ``as_of`` defaults to the UTC day of the newest response seen so far.
    """
    responses = read_stream(spark, feeds_path, schemas.FEED_RESPONSES, max_files)
    rejected = feeds.read_bodies(responses).filter(F.col("reason").isNotNull()).select(
        "feed", "symbol", "fetched_at", "reason"
    )
    quarantine = (
        rejected.writeStream.format("parquet")
        .option("path", f"{out_dir}/quarantine")
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    fetches = responses.select(
        F.lit("fetch").alias("kind"),
        F.lit("").alias("feed"),
        F.lit("").alias("code"),
        F.struct(
            F.lit(None).cast("date").alias("date"),
            F.col("fetched_at").alias("fetched_at"),
            F.lit(None).cast("double").alias("value"),
        ).alias(Q.BEST),
    )
    state = Q.latest_quotes(Q.quote_candidates(responses, cfg).unionByName(fetches))

    def publish(best: DataFrame, batch_id: int) -> None:
        best, when = materialize(best), as_of
        if when is None:
            when = best.filter(F.col("kind") == "fetch").select(utc_day("best.fetched_at")).scalar()
        write_version(Q.price_board(best, asset_info, when, cfg), f"{out_dir}/board")

    board = (
        state.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{checkpoint_dir}/board")
        .trigger(availableNow=True)
        .start()
    )
    _run(quarantine)
    _run(board)
    return read_current(spark, f"{out_dir}/board", BOARD_SCHEMA)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{out_dir}/quarantine")


# History refresh -----------------------------------------------------------------


PORTFOLIO_TABLES = ("ledger", "bank_balances", "loan_balances", "portfolio_settings")


def refresh_history(t: Tables, out_dir: str, changed: DataFrame | None = None, cfg: ReportConfig = DEFAULT) -> None:
    """Recompute the stored history of the ``changed`` portfolios (``portfolio_id``), or of all.

    ``t`` holds the complete tables. Rows of other portfolios are neither computed nor written;
    a changed portfolio without rows left loses its stored ones.
    """
    from folio.plans.jobs import history_of

    if changed is None:
        write_version(history_of(t, cfg), out_dir)
        return
    # Its files tell how small the list is: then the tables are filtered where they are, without a shuffle.
    changed = stored(changed.select("portfolio_id").distinct(), "changed")
    if not changed.isEmpty():
        own = {name: getattr(t, name).join(changed, "portfolio_id", "left_semi") for name in PORTFOLIO_TABLES}
        merge_version(history_of(dataclasses.replace(t, **own), cfg), out_dir, ["portfolio_id"], changed)


def stored_history(spark: SparkSession, out_dir: str, newest_as: str | None = None) -> DataFrame:
    """The stored history; ``newest_as`` names a column that is true for rows of the last refresh."""
    return read_current(spark, out_dir, HISTORY_SCHEMA, ["portfolio_id"], newest_as)


def run_history_refresh(
    spark: SparkSession,
    paths: dict[str, str],
    out_dir: str,
    checkpoint_dir: str,
    max_files: int | None = None,
    cfg: ReportConfig = DEFAULT,
) -> DataFrame:
    """Keep the net-worth history current as input files land; return the current table.

    ``paths`` maps every input table name to its landing folder or file. A change
    to a portfolio's rows recomputes that portfolio; a change to prices recomputes all.
    """
    signals = None
    for name in PORTFOLIO_TABLES:
        part = read_stream(spark, paths[name], schemas.TABLES[name], max_files).select(
            "portfolio_id", F.lit(False).alias("all")
        )
        signals = part if signals is None else signals.unionByName(part)
    prices = read_stream(spark, paths["asset_values"], schemas.ASSET_VALUES, max_files).select(
        F.lit(None).cast("bigint").alias("portfolio_id"), F.lit(True).alias("all")
    )
    signals = signals.unionByName(prices)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        changed = materialize(batch.distinct())
        if changed.isEmpty():
            return
        t = Tables(**{name: spark.read.schema(schemas.TABLES[name]).parquet(paths[name]) for name in schemas.TABLES})
        refresh_history(t, out_dir, None if not changed.where("all").isEmpty() else changed, cfg)

    query = (
        signals.writeStream.foreachBatch(refresh)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    compact(spark, out_dir, HISTORY_SCHEMA, ["portfolio_id"])
    return stored_history(spark, out_dir)
