"""Writers for validated tables: partitioned output with per-partition
replacement, and key-based merges of new rows into an existing table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_partitions(df: DataFrame, path: str, partition_cols: list[str], files_per_partition: int = 16) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions
    present in ``df`` (dynamic overwrite), so a rerun of a day replaces that day
    and never appends a second copy.

    Rows are spread over up to ``files_per_partition`` writer tasks per output
    partition by a hash of the whole row, so one very large day is written
    by many tasks; the hash is deterministic, so a retried task rewrites the
    same rows."""
    df.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_partition))
    df.repartition(*partition_cols, spread).write.mode("overwrite").partitionBy(*partition_cols).parquet(path)


def merge_by_key(existing: DataFrame, rows: DataFrame, key: list[str], on_conflict: str = "ignore") -> DataFrame:
    """The table after merging ``rows`` into ``existing`` on ``key``.

    ``ignore`` keeps existing rows and inserts only rows with new keys;
    ``overwrite`` replaces existing rows whose key arrives again.  Incoming
    rows are reduced to one per key first.  Both are anti-joins plus a
    union; write the result to a new location (a new snapshot) rather than
    over the table it was read from."""
    incoming = rows.dropDuplicates(key)
    if on_conflict == "ignore":
        return existing.unionByName(incoming.join(existing.select(*key), key, "left_anti"))
    if on_conflict == "overwrite":
        return existing.join(incoming.select(*key), key, "left_anti").unionByName(incoming)
    raise ValueError(f"unknown on_conflict {on_conflict!r}")


def write_report(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write a small report as CSV with a header, JSON lines (``json``) or
    Parquet, replacing what was there.  Reports are aggregates; large tables
    belong in ``write_partitions``."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "json":
        writer.json(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
