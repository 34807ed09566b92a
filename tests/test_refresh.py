"""A refresh computes and writes only what changed, and a history scans the ledger once."""

import dataclasses
import os

import pytest
from pyspark.sql import functions as F
from folio.plans import jobs
from folio.plans.jobs import history_of, unleveraged_of
from folio.session import shared_dir, stored
from folio.sources.tables import load_tables
from folio.streaming import incremental


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "sf0.001"))


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_tables_are_not_shuffled_to_find_few_changed_portfolios(spark, tables, tmp_path, monkeypatch):
    given, ids = [], tables.ledger.select("portfolio_id").where("portfolio_id % 5 = 0")
    monkeypatch.setattr(jobs, "history_of", lambda t, cfg: given.append(t) or history_of(t, cfg))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(limit)
    spark.conf.set(limit, "4k")  # the list takes less, the ledger's column of ids more
    try:
        incremental.refresh_history(tables, str(tmp_path), ids)
        plan = given[0].ledger._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, usual)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("report", [history_of, unleveraged_of])
def test_a_history_reads_every_ledger_row_once(spark, tables, report):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(kind):
        read.add(1)
        return kind

    counted = dataclasses.replace(tables, ledger=tables.ledger.withColumn("txn_type", seen.asNondeterministic()("txn_type")))
    report(counted).write.format("noop").mode("overwrite").save()
    assert read.value == tables.ledger.count()


def test_a_history_stores_less_than_its_ledger_takes_in_memory(spark, tables):
    size = lambda: sum(os.path.getsize(os.path.join(base, f)) for base, _, names in os.walk(shared_dir(spark).removeprefix("file:")) for f in names)
    before = size()
    history_of(tables).write.format("noop").mode("overwrite").save()
    assert size() - before < 60 * tables.ledger.count()


def test_a_history_deals_out_the_ledger_and_the_merged_rows_once(spark, tables, monkeypatch):
    plans = []
    monkeypatch.setattr(jobs, "stored", lambda df, name: plans.append(df) or stored(df, name))
    plans.append(history_of(tables))
    dealt = [df._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_COL") for df in plans]
    assert dealt == [0, 1, 0, 1]  # prices, ledger, portfolios, history
    assert "ENSURE_REQUIREMENTS" not in plans[1]._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "report", [history_of, unleveraged_of]
)
def test_values_are_made_and_summed_after_the_last_shuffle(spark, tables, report):
    plan = report(tables)._jdf.queryExecution().executedPlan().toString()
    last_steps, *earlier = plan.split("REPARTITION_BY_NUM")  # plans are printed from the last step to the first
    assert len(earlier) == 1
    assert "Generate explode" in last_steps and "Exchange hashpartitioning" not in last_steps


@pytest.mark.parametrize("report", [history_of, unleveraged_of])
def test_a_history_sums_values_without_sorting_them(spark, tables, report):
    plan = report(tables)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan.split("REPARTITION_BY_NUM")[0]


def test_stored_tables_are_made_by_small_tasks(spark):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    seen = []

    class Rows:
        """Rows to be stored that note the task size while they are written."""

        sparkSession, schema = spark, spark.range(3).schema

        @property
        def write(self):
            seen.append(spark.conf.get(size))
            return spark.range(3).write

    assert stored(Rows(), "small").count() == 3
    assert seen == ["16m"] and spark.conf.get(size, None) is None
