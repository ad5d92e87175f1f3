"""Scan raw tables from a folder that holds one Parquet file (or folder) per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardstick.session import ensure_utc
from yardstick.sources.schemas import DDL


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base`` with its declared schema.

    Column pruning and filter push-down reach the Parquet scan because the
    result is a plain scan node; callers select and filter lazily.
    """
    ensure_utc(spark)
    reader = spark.read
    if name in DDL:
        reader = reader.schema(DDL[name])
    return reader.parquet(table_path(base, name))


def read_csv(spark: SparkSession, path: str, schema: str, null_values: str = "",
             header: bool = True) -> DataFrame:
    """CSV with a declared schema and a custom null token (no inference)."""
    return (spark.read.schema(schema).option("header", header)
            .option("nullValue", null_values).csv(path))


def read_json(spark: SparkSession, path: str, schema: str, root: str | None = None,
              keyed: bool = False) -> DataFrame:
    """Nested JSON documents (one per file, multi-line) with a declared schema.

    With ``root`` naming an array of records, one row per record with its
    0-based ``position``; with ``keyed`` set, ``root`` is an object whose
    keys are record ids, giving one row per entry with the key as ``id``.
    Without ``root`` each document is one row."""
    docs = spark.read.schema(schema).option("multiLine", True).json(path)
    if root is None:
        return docs
    if keyed:
        return docs.select(F.explode(F.col(root)).alias("id", "_rec")).select("id", "_rec.*")
    return docs.select(F.posexplode(F.col(root)).alias("position", "_rec")).select("position", "_rec.*")
