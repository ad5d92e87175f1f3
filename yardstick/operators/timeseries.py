"""Time-series operators, always partitioned by a series key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardstick.operators.ranks import average_ranks, weight_below


def pettitt(df: DataFrame, keys: list[str], time: str, value: str) -> DataFrame:
    """Pettitt change-point test per series.

    With average ranks r_i in time order, U_t = 2·Σ_{i≤t} r_i − t(n + 1); the
    change point is the first t with the largest |U_t|, k = that |U_t| and
    p = min(1, 2·exp(−6k² / (n³ + n²))).  Ranks come from the distributed
    rank helper; the running sum is a window over each series in time order.
    """
    rows = df.where(F.col(value).isNotNull()).select(*keys, time, value)
    ranks = average_ranks(rows, keys, value).select(*keys, value, "avg_rank", F.col("n_total").alias("n"))
    ranked = rows.join(ranks, [*keys, value])
    ordered = Window.partitionBy(*keys).orderBy(time)
    run = ordered.rowsBetween(Window.unboundedPreceding, 0)
    u = ranked.select(*keys, time, "n", F.row_number().over(ordered).alias("t"),
                      F.sum("avg_rank").over(run).alias("s"))
    u = u.withColumn("k", F.abs(2 * F.col("s") - F.col("t") * (F.col("n") + 1)))
    best = u.groupBy(*keys).agg(
        F.first("n").alias("n"),
        F.min_by(F.col(time), F.struct(-F.col("k"), F.col("t"))).alias("change_time"),
        F.max("k").cast("double").alias("k"))
    n = F.col("n").cast("double")
    return best.withColumn("p_value", F.least(F.lit(1.0), 2 * F.exp(-6 * F.col("k") * F.col("k") / (F.pow(n, 3) + F.pow(n, 2)))))


def expanding_zscore(df: DataFrame, keys: list[str], time: str, value: str) -> DataFrame:
    """Each value against the mean and population deviation of the strictly
    earlier rows of its series: z = (x − mean) / std, null for the first row
    and whenever the earlier rows have no spread.

    Running counts, sums and sums of squares come from the distributed
    running sums, so a very long series spans many tasks.  ``time`` must be
    unique within a series."""
    rows = df.where(F.col(value).isNotNull()).select(*keys, time, F.col(value).cast("double").alias(value))
    w = rows.select("*", F.lit(1).alias("_n"), F.col(value).alias("_s"), (F.col(value) * F.col(value)).alias("_q"))
    below = weight_below(w, keys, time, ["_n", "_s", "_q"])
    n = F.col("_n_below").cast("double")
    mean = F.try_divide(F.col("_s_below"), n)
    var = F.when(n > 0, F.greatest(F.try_divide(F.col("_q_below"), n) - mean * mean, F.lit(0.0)))
    std = F.sqrt(var)
    return below.select(*keys, time, value, F.col("_n_below").alias("prior_rows"), mean.alias("prior_mean"),
                        std.alias("prior_std"),
                        F.when(std > 1e-12, (F.col(value) - mean) / std).alias("zscore"))


def streaks(df: DataFrame, keys: list[str], order: list[str], label: str) -> DataFrame:
    """Runs of equal labels in ``order`` (which must be unique within a
    series), one row per run: its 0-based index in the series, label, the
    ``order`` values of its first row and its length.

    Positions come from the distributed running count; a run starts where a
    row's label differs from the row just before it, found by joining each
    row to its predecessor on position.  Run lengths are the gaps between
    consecutive starts, so no series is ever walked in one task.  Rows with a
    null label are left out."""
    from yardstick.operators.modelling import global_position

    rows = df.where(F.col(label).isNotNull()).select(*keys, *order, label)
    pos = global_position(rows, order, keys)
    prev = pos.select(*keys, (F.col("position") + 1).alias("position"), F.col(label).alias("_prev"))
    starts = pos.join(prev, [*keys, "position"], "left").where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col(label))).select(
        *keys, *order, label, F.col("position").alias("start_pos"), F.col("group_rows").alias("series_rows"))
    numbered = global_position(starts, ["start_pos"], keys).withColumnRenamed(
        "position", "streak_index").drop("group_rows")
    nxt = numbered.select(*keys, (F.col("streak_index") - 1).alias("streak_index"), F.col("start_pos").alias("_next"))
    return numbered.join(nxt, [*keys, "streak_index"], "left").select(
        *keys, "streak_index", label, *order,
        (F.coalesce(F.col("_next"), F.col("series_rows")) - F.col("start_pos")).alias("length"))


def streak_summary(runs: DataFrame, by: list[str], label: str) -> DataFrame:
    """Per label: number of runs, mean and longest length."""
    return runs.groupBy(*by, label).agg(F.count("*").alias("streaks"), F.avg("length").alias("mean_length"),
                                        F.max("length").alias("longest"))


def streak_transitions(runs: DataFrame, keys: list[str], by: list[str], label: str) -> DataFrame:
    """Each run's length against the length of the next run of the same series:
    counts per (label, length, next_length), with the correlation of the two
    lengths per label repeated on each row."""
    nxt = runs.select(*keys, (F.col("streak_index") - 1).alias("streak_index"), F.col("length").alias("next_length"))
    pairs = runs.join(nxt, [*keys, "streak_index"])
    counts = pairs.groupBy(*by, label, "length", "next_length").agg(F.count("*").alias("pairs"))
    corr = pairs.groupBy(*by, label).agg(F.corr(F.col("length").cast("double"),
                                                F.col("next_length").cast("double")).alias("length_correlation"))
    return counts.join(corr, [*by, label])


def streak_geometric_fit(runs: DataFrame, by: list[str], label: str, grid: int = 99) -> DataFrame:
    """Most likely geometric parameter p in {0.01, .., 0.99} for the run lengths
    of each label, with the probability mass renormalised over the lengths
    actually observed: log L(p) = Σ c_L·log f(L) − N·log Σ_L f(L), where
    f(L) = p(1 − p)^(L−1) and the second sum runs over distinct lengths.

    The length histogram is small; each of its rows is expanded over the p
    grid with ``explode`` and the log-likelihood is a grouped sum."""
    hist = runs.groupBy(*by, label, "length").agg(F.count("*").alias("c"))
    ps = F.array(*[F.lit(round((i + 1) / (grid + 1), 6)) for i in range(grid)])
    expanded = hist.select(*by, label, "length", "c", F.explode(ps).alias("p"))
    logf = F.log("p") + (F.col("length") - 1) * F.log(1 - F.col("p"))
    ll = expanded.groupBy(*by, label, "p").agg(
        F.sum(F.col("c") * logf).alias("_ll"), F.sum(F.exp(logf)).alias("_mass"), F.sum("c").alias("_n"))
    ll = ll.withColumn("log_likelihood", F.col("_ll") - F.col("_n") * F.log("_mass"))
    return ll.groupBy(*by, label).agg(
        F.first("_n").alias("streaks"),
        F.max_by("p", F.struct(F.col("log_likelihood"), -F.col("p"))).alias("p_hat"),
        F.max("log_likelihood").alias("log_likelihood"))
