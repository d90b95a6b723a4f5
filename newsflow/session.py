"""Session helpers: settings the jobs rely on and where durable scratch data goes."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes.  Times are UTC instants; AQE re-plans joins and
# shuffle partition counts at run time and splits skewed join partitions.
# Text enrichment costs far more CPU per byte than the shuffles around it, so
# AQE may merge shuffle partitions only down to a small minimum size: small
# inputs still spread over every core, large ones are unaffected.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on (safe to call repeatedly)."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "newsflow", driver_memory: str = "8g", **conf) -> SparkSession:
    """Create or reuse a session with the settings above.

    On a cluster the master and resources come from spark-submit; this helper
    is for local runs and tests.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    builder = builder.config("spark.sql.shuffle.partitions", "8").config("spark.driver.memory", driver_memory)
    for key, value in {**SESSION_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables.

    Taken from ``spark.checkpoint.dir`` as set by the cluster.  Only when the
    setting is absent (local runs and tests) a fresh local folder is made and
    registered, so that ``DataFrame.checkpoint`` works everywhere.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="newsflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's output."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a work table and read it back.

    Later steps read files instead of repeating the plan, survive lost
    executors, and know the table's real size when they choose a join.
    Nothing stays cached, so a later call sees its own input.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set = set()
# Rows go to Python workers and back in batches, of which each task holds several
# copies.  Ten thousand long texts, Spark's default, take as much as a small heap.
BATCH_BYTES = "4m"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the Python workers, and have rows sent
    to them in small batches.

    Jobs with Python tasks (pandas UDFs, ``mapInPandas``) unpickle functions
    that live in this package, so the package is zipped once per
    application and distributed with ``addPyFile``, as ``--py-files`` would.
    """
    import zipfile

    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="newsflow-pyfiles-"), "newsflow.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.join("newsflow", os.path.relpath(full, pkg_dir)))
    spark.sparkContext.addPyFile(out)
    _SHIPPED.add(app)


def materialize(df):
    """Write ``df`` as a reliable checkpoint and return the checkpointed
    DataFrame (lineage cut, survives executor loss).

    The data is cached while the checkpoint is written, so the plan runs
    once rather than once for the eager count and again for the write.
    """
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
