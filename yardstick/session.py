"""Session settings and the shared working folder.

The library never hard-codes where data lives.  Jobs that need scratch
space (streaming checkpoints, lineage cuts) use the folder named by the
session's ``spark.checkpoint.dir``; on a cluster that is a shared file
system.  Only when that setting is missing, as in a local test session,
do we make a private folder and register it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC calendar arithmetic and runtime re-planning.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "yardstick") -> SparkSession:
    """A session with the settings above; use a cluster's own builder in production."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All day, week and month boundaries in this library are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  If it is unset in a
    local session, a private folder is created and registered so that
    ``DataFrame.checkpoint()`` and streaming checkpoints have a home; on a
    cluster an unset folder is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on a shared file system; "
                           "executors on other machines cannot read a local folder")
    # ``spark.checkpoint.dir`` is a static setting that cannot change once the
    # session runs, so the private folder is registered with the context only.
    local = tempfile.mkdtemp(prefix="yardstick-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named sub-folder of the checkpoint folder for one run."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table in the checkpoint folder and read back.

    Like ``DataFrame.checkpoint()`` it cuts the lineage and survives lost executors, but it runs the plan only once."""
    path = os.path.join(run_folder(df.sparkSession, name), "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
