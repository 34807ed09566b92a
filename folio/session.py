"""Spark session settings and the shared working folder.

Jobs that write outputs, streaming checkpoints or lineage-cutting tables put them
under the folder the cluster names in ``spark.checkpoint.dir``. That folder must be
shared storage visible to every executor. Only a local-mode session (tests, a
laptop) without that setting gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings that shape the plans: AQE re-plans joins from runtime sizes (broadcast
# only below the threshold, sort-merge beyond it) and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
}

TASK_SIZE = "16m"  # shuffled data for one task of a stored table


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """A session with the settings the jobs assume; for local runs and tests."""
    builder = SparkSession.builder.master(master).appName("folio")
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new private folder, which is
    then registered as the session's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="folio-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Meant for reduced intermediate tables that several branches of one report
    read: they are computed and written in one job instead of once per branch
    (each recompute would scan the raw ledger again), and a lost executor re-reads
    the saved blocks instead of recomputing them. The partitioning of ``df`` is
    kept, so a later window on the same keys needs no new shuffle.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str, area: str = "tables") -> DataFrame:
    """Write ``df`` once as Parquet into the shared folder and read it back.

    Like :func:`materialize`, for tables that grow with the input: columns take a small part of
    the space that checkpointed rows do, but the partitioning is lost. Each call writes a new
    folder, left to the cluster's retention policy. Unless the session says how much data a task
    should take, it is less than Spark's default: folded in memory, rows take many times the space.
    """
    spark, size = df.sparkSession, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    path = f"{job_dir(spark, area)}/{name}-{uuid.uuid4().hex}"
    by_default = spark.conf.get(size, None) is None
    if by_default:
        spark.conf.set(size, TASK_SIZE)
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        if by_default:
            spark.conf.unset(size)
    return spark.read.schema(df.schema).parquet(path)


_SHIPPED: set[tuple[str, str]] = set()


def ship_packages(spark: SparkSession, *packages) -> None:
    """Make Python packages importable by the executors' Python workers.

    Zips each package's folder once per Spark application and adds it with
    ``addPyFile``, which copies it to every executor. Needed only by the steps
    that run Python on executors; a cluster with the package installed is not
    affected.
    """
    app = spark.sparkContext.applicationId
    for package in packages:
        key = (app, package.__name__)
        if key in _SHIPPED:
            continue
        folder = os.path.dirname(os.path.abspath(package.__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="folio-ship-"), f"{package.__name__}.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
            for base, _dirs, files in os.walk(folder):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(base, name)
                        z.write(full, os.path.relpath(full, os.path.dirname(folder)))
        spark.sparkContext.addPyFile(archive)
        _SHIPPED.add(key)


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared folder, named by ``parts``; created for local paths."""
    path = "/".join([shared_dir(spark), *parts])
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path

