"""Row selection and weighting for modelling tables: skew reduction,
class rebalancing and stratified samples.

Random choices are hashes of a seed and the row key, so a retried task
selects the same rows.  Per-group positions come from the distributed
running count, so a group holding most rows is still split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardstick.operators.modelling import global_position


def reduce_skew(df: DataFrame, col: str, method: str, out: str | None = None) -> DataFrame:
    """``log1p`` (ln(1 + x)), ``log10`` (log10(x + 1)), ``sqrt``, or ``reflected_log``
    (ln(1 + max + 1 − x), for left-skewed columns; the maximum is one
    aggregate joined back as a single-row table)."""
    x = F.col(col).cast("double")
    target = out or f"{col}_{method}"
    if method == "log1p":
        return df.withColumn(target, F.log1p(x))
    if method == "log10":
        return df.withColumn(target, F.log10(x + 1))
    if method == "sqrt":
        return df.withColumn(target, F.sqrt(x))
    if method == "reflected_log":
        top = df.agg(F.max(x).alias("_max")).withColumn("_k", F.lit(1))
        return (df.withColumn("_k", F.lit(1)).join(F.broadcast(top), "_k")
                .withColumn(target, F.log1p(F.col("_max") + 1 - x)).drop("_k", "_max"))
    raise ValueError(f"unknown method {method!r}")


def class_weights(df: DataFrame, label: str, out: str = "class_weight") -> DataFrame:
    """Weight n / (classes · n_class) per row, so every class carries equal total weight."""
    counts = df.groupBy(label).agg(F.count("*").alias("_nc"))
    totals = counts.agg(F.sum("_nc").alias("_n"), F.count("*").alias("_k")).withColumn("_j", F.lit(1))
    weights = counts.withColumn("_j", F.lit(1)).join(totals, "_j").select(
        label, (F.col("_n") / (F.col("_k") * F.col("_nc"))).alias(out))
    return df.join(F.broadcast(weights), label)


def upsample_to_majority(df: DataFrame, label: str, key: str, seed: int = 0) -> DataFrame:
    """Every class brought to the majority class's row count: each row of a
    smaller class is repeated floor(ratio) times and a hash-chosen share of
    its rows once more, so class sizes match up to hashing noise without any
    class being collected.  Adds ``copy`` (0 for the original row)."""
    counts = df.groupBy(label).agg(F.count("*").alias("_nc"))
    top = counts.agg(F.max("_nc").alias("_nmax")).withColumn("_j", F.lit(1))
    ratios = counts.withColumn("_j", F.lit(1)).join(top, "_j").select(
        label, (F.col("_nmax") / F.col("_nc")).alias("_r"))
    with_r = df.join(F.broadcast(ratios), label)
    frac = F.col("_r") - F.floor("_r")
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 30)).cast("double") + 0.5) / float(1 << 30)
    copies = F.floor("_r").cast("int") + F.when(u < frac, 1).otherwise(0)
    return with_r.withColumn("copy", F.explode(F.sequence(F.lit(0), copies - 1))).drop("_r")


def stratified_sample(df: DataFrame, key: str, group: str | None = None, top: int = 10, n: int = 100,
                      seed: int = 0) -> DataFrame:
    """Up to ``n`` rows from each of the ``top`` most frequent groups (ties to the
    smaller group value), chosen by a seeded hash of ``key``; with no group,
    ``n`` rows of the whole table the same way.  A sampling operator: the
    row cap is its purpose."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    if group is None:
        ranked = global_position(df.withColumn("_h", h), ["_h", key])
        return ranked.where(F.col("position") < n).drop("_h", "position", "group_rows")
    counts = df.where(F.col(group).isNotNull()).groupBy(group).agg(F.count("*").alias("_c"))
    from pyspark.sql import Window
    # One row per group value goes into this ranking; the row_number filter is a top-k.
    order = Window.orderBy(F.col("_c").desc(), F.col(group))
    chosen = counts.withColumn("_rk", F.row_number().over(order)).where(F.col("_rk") <= top).select(group)
    rows = df.join(F.broadcast(chosen), group, "left_semi").withColumn("_h", h)
    ranked = global_position(rows, ["_h", key], [group])
    return ranked.where(F.col("position") < n).drop("_h", "position", "group_rows")
