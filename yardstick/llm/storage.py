"""Intermediate tables and binary files in the folder that all executors share."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardstick.session import run_folder


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back.

    This cuts the lineage: later stages survive the loss of any executor without repeating the
    work behind ``df``, and a join of two stored tables shuffles both sides, so that adaptive
    execution can split a hot key."""
    path = posixpath.join(run_folder(df.sparkSession, name), "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession, name: str) -> str:
    """The address of a new folder for files that tasks write themselves."""
    return run_folder(spark, name)


def _file_system(address: str) -> tuple[fs.FileSystem, str]:
    if re.match(r"\w[\w+.-]+://", address) and not address.startswith("file:"):
        return fs.FileSystem.from_uri(address)
    return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", address)


@contextmanager
def new_file(folder: str, name: str) -> Iterator[tuple[str, fs.FileSystem]]:
    """Yields (address, output stream) of a file that no other attempt of the same task writes.

    Only the files that a task's own result names count; those of lost or repeated attempts are
    never read."""
    address = posixpath.join(folder, f"{uuid.uuid4().hex[:12]}-{name}")
    system, path = _file_system(address)
    system.create_dir(posixpath.dirname(path), recursive=True)
    with system.open_output_stream(path, compression=None) as stream:
        yield address, stream


def open_file(address: str):
    """A seekable binary reader of a shared file."""
    system, path = _file_system(address)
    return system.open_input_file(path)


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Bound the rows handed to Python at once, as single texts can be very long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def labelled_sample(rows: DataFrame, key: str, label: str, per_label: int, seed: int) -> tuple[DataFrame, dict]:
    """About ``per_label`` rows of each label (all, where there are fewer), chosen by a hash of
    ``key``, and the number of rows of each label in the whole table.

    Rows without a label are left out. The choice needs no shuffle of the rows."""
    labelled = rows.where(F.col(label).isNotNull())
    totals = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}  # one row per label
    if not totals:
        return labelled, totals
    shares = F.create_map(*[F.lit(x) for k, n in totals.items() for x in (k, min(1.0, per_label / n))])
    return labelled.where(hash_share(F.col(key), seed) < shares[F.col(label)]), totals


def hash_share(key: Column, seed: int) -> Column:
    """A number in [0, 1) that depends on the key alone."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 31)) / float(1 << 31)


def add_earlier_totals(stored: DataFrame, part: str, sums: dict[str, str]) -> DataFrame:
    """Turn running sums within a partition into running sums over the whole table.

    ``sums`` maps a column that holds the sum before each row, within its partition, to the column
    that holds the sum after it. ``part`` numbers the partitions in their global order. Only one
    row of totals per partition passes the driver. ``stored`` must be a stored table, as a second
    run of the same plan may partition its rows otherwise."""
    totals = stored.groupBy(part).agg(*[F.max(after).alias(before) for before, after in sums.items()]).orderBy(part).collect()
    offsets, so_far = [], [0] * len(sums)
    for row in totals:
        offsets.append((row[part], *so_far))
        so_far = [a + b for a, b in zip(so_far, row[1:], strict=True)]
    names = [f"_{i}" for i in range(len(sums))]
    earlier = stored.sparkSession.createDataFrame(offsets, f"{part} int, " + ", ".join(f"{n} long" for n in names))
    joined = stored.join(F.broadcast(earlier), part)
    return joined.withColumns({c: F.col(c) + F.col(n) for c, n in zip(sums, names, strict=True)}).drop(*names)
