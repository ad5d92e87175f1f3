"""Tables that a stream writes one folder per micro-batch.

A batch only ever writes its own folder, so a replay after a stop replaces what the stopped attempt left
and no earlier rows are at risk; readers combine the folders.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store the path names; failures to reach the store are raised."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop)


def is_folder(spark: SparkSession, path: str) -> bool:
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.exists(hadoop) and system.getFileStatus(hadoop).isDirectory()


def write_batch(rows: DataFrame, table: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write the rows of one micro-batch, replacing what an earlier attempt at the same batch wrote."""
    folder = posixpath.join(table, f"batch_id={batch_id}")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(folder)


def read_batches(spark: SparkSession, table: str, schema: StructType, up_to: int | None = None) -> DataFrame:
    """All rows with their ``batch_id``; none if nothing was written yet. ``up_to`` leaves out later batches."""
    with_batch = StructType([*schema.fields]).add("batch_id", "long")
    if not path_exists(spark, table):
        return spark.createDataFrame([], with_batch)
    rows = spark.read.schema(with_batch).parquet(table)
    return rows if up_to is None else rows.where(F.col("batch_id") <= up_to)


def batch_days(rows: DataFrame, day: str) -> list:
    return [r[0] for r in rows.select(day).distinct().collect()]


def append_new(rows: DataFrame, table: str, batch_id: int, key: str, day: str, days: list | None = None) -> list:
    """Add the rows whose ``key`` no earlier batch has, partitioned by ``day``; returns the days of the batch.

    Copies of a key share their day, so only partitions of the batch's own days are read. A caller that
    knows these ``days`` spares the rows a pass; it may name more days than the rows have."""
    spark = rows.sparkSession
    if days is None:
        days = batch_days(rows, day)
    earlier = read_batches(spark, table, rows.schema, batch_id - 1).where(F.col(day).isin(days)) if days else None
    fresh = rows.dropDuplicates([key])
    if earlier is not None:
        fresh = fresh.join(earlier.select(key, day), [key, day], "left_anti").select(*rows.columns)
    write_batch(fresh, table, batch_id, (day,))
    return days


def newest_versions(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """Of rows that later batches wrote again, the one of the latest batch."""
    rows = spark.read.parquet(table)
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_r")).select(*keys, "_r.*")
