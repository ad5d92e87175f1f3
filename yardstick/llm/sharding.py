"""Cut a corpus into contiguous shards of nearly equal size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardstick.llm.storage import add_earlier_totals, small_batches, store

_SUMS = "_part int, _bytes long, _rows long, _bytes_end long, _rows_end long"


def balanced_shards(rows: DataFrame, key: str, size: str, shards: int) -> DataFrame:
    """Every row with ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... within the shard) added.

    In the order of ``key`` (nulls first; equal keys in any order, which then stays fixed) a row
    goes to the shard in whose equal part of all bytes it begins. So shards are contiguous, and each
    is within the largest row of the equal size. ``size`` must not be negative; null counts as 0.
    Rows are range-partitioned and stored once with running sums inside their partition; what lies
    before a partition comes from one total per partition. Existing columns ``shard`` and ``slot``
    are replaced."""
    small_batches(rows.sparkSession)
    order = F.col(key).asc_nulls_first()
    ordered = (rows.drop("shard", "slot").withColumn("_size", F.coalesce(F.col(size).cast("long"), F.lit(0)))
               .repartitionByRange(order).sortWithinPartitions(order))
    stored = store(ordered.mapInArrow(_running_sums, f"{_ddl(ordered)}, {_SUMS}"), "ordered")
    placed = add_earlier_totals(stored, "_part", {"_bytes": "_bytes_end", "_rows": "_rows_end"})
    everything = stored.agg(F.sum("_size")).first()[0] or 1
    placed = placed.withColumn("shard", F.least(F.lit(shards - 1), F.floor(F.col("_bytes") * (shards / everything)).cast("int")))
    first = placed.groupBy("shard").agg(F.min("_rows").alias("_first"))
    return (placed.join(F.broadcast(first), "shard")  # one row per shard
            .select(*[c for c in ordered.columns if c != "_size"], "shard", (F.col("_rows") - F.col("_first")).alias("slot")))


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in df.schema)


def _running_sums(batches):
    part, size, count = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        sizes = batch.column("_size").to_numpy()
        ends, places = size + np.cumsum(sizes), count + np.arange(len(sizes))
        own = [np.full(len(sizes), part, np.int32), ends - sizes, places, ends, places + 1]
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, own)], names=[
            *batch.schema.names, "_part", "_bytes", "_rows", "_bytes_end", "_rows_end"])
        size, count = size + int(sizes.sum()), count + len(sizes)
