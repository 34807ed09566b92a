"""Incremental jobs stopped and restarted over files that land in several steps."""

import os
import tempfile

from folio.plans.jobs import history_of
from folio.sources.tables import load_tables
from folio.streaming import incremental
from tests.oracle import compare


def _land(df, folder, step):
    df.write.parquet(os.path.join(folder, f"step={step}"))


def _glob(folder):
    return os.path.join(folder, "step=*")


def test_ledger_positions_survive_restart(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    ledger = load_tables(spark, root).ledger
    work = tempfile.mkdtemp(prefix="stream-")
    landing, out, checkpoint = (os.path.join(work, p) for p in ("landing", "out", "checkpoint"))
    # Later-dated rows land first; the back-dated rest lands after a restart.
    _land(ledger.filter("date >= DATE'2022-01-01' OR date IS NULL"), landing, 1)
    incremental.run_ledger_positions(spark, _glob(landing), out, checkpoint)
    _land(ledger.filter("date < DATE'2022-01-01'"), landing, 2)
    got = incremental.run_ledger_positions(spark, _glob(landing), out, checkpoint)
    again = incremental.run_ledger_positions(spark, _glob(landing), out, checkpoint)
    want = incremental.ledger_positions(ledger)
    assert compare([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None
    assert compare([tuple(r) for r in again.collect()], [tuple(r) for r in want.collect()]) is None


def test_price_board_ignores_arrival_order(spark, data_dir):
    from folio.operators import pricing as Q

    root = os.path.join(data_dir, "sf0.001")
    t = load_tables(spark, root)
    work = tempfile.mkdtemp(prefix="stream-")
    landing, out, checkpoint = (os.path.join(work, p) for p in ("landing", "out", "checkpoint"))
    cut = t.feed_responses.selectExpr("percentile_approx(fetched_at, 0.5)").first()[0]
    # Newer responses land before older ones, and some arrive twice.
    _land(t.feed_responses.filter(t.feed_responses.fetched_at >= cut), landing, 1)
    incremental.run_price_board(spark, _glob(landing), t.asset_info, out, checkpoint, as_of="2024-07-01")
    _land(t.feed_responses.filter(t.feed_responses.fetched_at < cut), landing, 2)
    _land(t.feed_responses.limit(50), landing, 3)
    got = incremental.run_price_board(spark, _glob(landing), t.asset_info, out, checkpoint, as_of="2024-07-01")
    want = Q.price_board(Q.latest_quotes(Q.quote_candidates(t.feed_responses)), t.asset_info, "2024-07-01")
    assert compare([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None
    quarantined = incremental.read_quarantine(spark, out).count()
    assert quarantined >= 1


def test_history_refresh_after_restart(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    t = load_tables(spark, root)
    work = tempfile.mkdtemp(prefix="stream-")
    out, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    paths = {}
    for name in t.__dataclass_fields__:
        paths[name] = os.path.join(work, "landing", name)
    frames = dict(t.__dict__)
    # First step: everything before mid-2021; after a restart, the rest lands, back-dated rows included.
    for name, df in frames.items():
        if "date" in df.columns:
            _land(df.filter("date < DATE'2021-07-01'"), paths[name], 1)
        else:
            _land(df, paths[name], 1)
    globs = {name: _glob(p) for name, p in paths.items()}
    incremental.run_history_refresh(spark, globs, out, checkpoint)
    for name, df in frames.items():
        if "date" in df.columns:
            _land(df.filter("date >= DATE'2021-07-01' OR date IS NULL"), paths[name], 2)
    got = incremental.run_history_refresh(spark, globs, out, checkpoint)
    want = history_of(t)
    assert compare([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None
