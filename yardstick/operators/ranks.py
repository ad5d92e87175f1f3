"""Distributed ranks and running sums over ordered values.

Many statistics need, for each distinct value, how much weight lies below
it: average ranks (Spearman, rank tests, Pettitt), ROC AUC, empirical CDFs
(KS, Wasserstein) and the Gini index.  A window partitioned only by a
feature or a group runs in one task per group, which does not scale when one
group holds most rows.  ``weight_below`` instead:

1. expects rows already reduced to one per (keys, value) with their weights,
2. range-partitions them on (keys, value), so one large group spans many
   partitions in value order,
3. computes running sums inside each partition, and
4. adds the totals of all earlier partitions of the same key, taken from a
   small (keys x partitions) table.

Range bounds come from sampling, so two evaluations of the same range
exchange may place a boundary differently.  The partition assignment is
therefore computed once and saved with ``checkpoint()`` in the session's
checkpoint folder; both the running sums and the offsets read that one
saved assignment, which also survives the loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def weight_below(df: DataFrame, keys: list[str], value: str, weights: list[str],
                 partitions: int | None = None) -> DataFrame:
    """Add ``<w>_below`` (sum of w over strictly smaller values of the same keys)
    and ``<w>_total`` for every weight column.  One row per (keys, value) in."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    from yardstick.session import checkpoint_dir
    checkpoint_dir(spark)
    ranged = df.repartitionByRange(n, *keys, value).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    local = Window.partitionBy(*keys, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    with_local = ranged.select("*", *[F.coalesce(F.sum(w).over(local), F.lit(0)).alias(f"_{w}_local")
                                      for w in weights])
    part_totals = ranged.groupBy(*keys, "_part").agg(*[F.sum(w).alias(f"_{w}_part") for w in weights])
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = part_totals.select(
        *keys, "_part",
        *[F.coalesce(F.sum(f"_{w}_part").over(earlier), F.lit(0)).alias(f"_{w}_offset") for w in weights],
        *[F.sum(f"_{w}_part").over(whole).alias(f"{w}_total") for w in weights],
    )
    joined = with_local.join(offsets, [*keys, "_part"])
    out = joined.select(*df.columns,
                        *[(F.col(f"_{w}_local") + F.col(f"_{w}_offset")).alias(f"{w}_below") for w in weights],
                        *[F.col(f"{w}_total") for w in weights])
    return out


def average_ranks(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per (keys, distinct value): count ``n`` and average rank (1-based, ties averaged).

    ``values`` holds one row per observation.  The result has one row per
    distinct value, which is what rank statistics aggregate over.
    """
    counts = values.groupBy(*keys, value).agg(F.count("*").alias("n"))
    below = weight_below(counts, keys, value, ["n"])
    return below.withColumn("avg_rank", F.col("n_below") + (F.col("n") + 1) / 2.0)


def binary_auc(scored: DataFrame, keys: list[str], label: str, score: str) -> DataFrame:
    """ROC AUC per group (ties count half); null when a group has one class.

    AUC = P(score of a positive > score of a negative) + 0.5·P(tie), summed
    over distinct scores from the negatives lying below each positive value.
    """
    per_value = scored.groupBy(*keys, score).agg(
        F.sum(F.col(label).cast("long")).alias("pos"),
        F.sum((1 - F.col(label)).cast("long")).alias("neg"))
    below = weight_below(per_value, keys, score, ["neg"])
    return below.groupBy(*keys).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("_u"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_q"),
    ).select(*keys, F.when((F.col("_p") > 0) & (F.col("_q") > 0),
                           F.col("_u") / (F.col("_p") * F.col("_q"))).alias("auc"))


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics, per group.

    Rows are reduced to counts per distinct value, positioned with the
    distributed running count, and each requested order statistic is picked
    in one aggregate, so no group's values are ever gathered in one place.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("c"))
    return quantiles_of_counts(weight_below(counts, keys, value, ["c"]), keys, value, "c", probs)


def quantiles_of_counts(ranked: DataFrame, keys: list[str], value: str, count: str, probs: dict[str, float]) -> DataFrame:
    """Quantiles as above from one row per distinct value, with its ``count`` and the running sums of ``weight_below``."""
    start, stop = F.col(f"{count}_below"), F.col(f"{count}_below") + F.col(count)
    aggs = []
    for name, p in probs.items():
        pos = (F.col(f"{count}_total") - 1) * F.lit(float(p))
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [F.max(F.when((start <= lo) & (lo < stop), F.col(value))).alias(f"_{name}_a"),
                 F.max(F.when((start <= hi) & (hi < stop), F.col(value))).alias(f"_{name}_b"),
                 F.first(pos - lo).alias(f"_{name}_w")]
    picked = ranked.groupBy(*keys).agg(*aggs)
    return picked.select(*keys, *[(F.col(f"_{n}_a") + F.col(f"_{n}_w") * (F.col(f"_{n}_b") - F.col(f"_{n}_a"))).alias(n)
                                  for n in probs])
