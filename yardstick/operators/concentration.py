"""Concentration and inequality of a value across entities, per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardstick.operators.ranks import weight_below


def shares(df: DataFrame, by: list[str], entity: str, value: str) -> DataFrame:
    """Entity total and its share of the group total."""
    totals = df.groupBy(*by, entity).agg(F.sum(value).alias("value"))
    return totals.withColumn("share", F.try_divide(F.col("value"), F.sum("value").over(Window.partitionBy(*by))))


def hhi(df: DataFrame, by: list[str], entity: str, value: str) -> DataFrame:
    """Herfindahl-Hirschman index on a 0-1 scale: Σ share² per group."""
    per = df.groupBy(*by, entity).agg(F.sum(value).alias("_v"))
    return per.groupBy(*by).agg((F.sum(F.col("_v") * F.col("_v")) / F.pow(F.sum("_v"), 2)).alias("hhi"))


def gini(entity_values: DataFrame, by: list[str], value: str) -> DataFrame:
    """Gini index Σ(2i − n − 1)·x_i / (n·Σx) over values sorted ascending.

    Ties contribute the same whatever their order, so rows are reduced to
    one per distinct value (count c, starting position s); that value adds
    x·c·(2s + c − n).  Positions come from the distributed running count.
    """
    per_value = entity_values.groupBy(*by, value).agg(F.count("*").alias("c"))
    ranked = weight_below(per_value, by, value, ["c"])
    term = F.col(value) * F.col("c") * (2 * F.col("c_below") + F.col("c") - F.col("c_total"))
    return ranked.groupBy(*by).agg(
        (F.sum(term) / (F.first("c_total") * F.sum(F.col(value) * F.col("c")))).alias("gini"))


def top_n_share(entity_values: DataFrame, by: list[str], value: str, n: int = 10) -> DataFrame:
    """Combined share of the n largest values per group (a top-k report)."""
    rank = Window.partitionBy(*by).orderBy(F.col(value).desc())
    top = entity_values.withColumn("_rk", F.row_number().over(rank)).where(F.col("_rk") <= n)
    top_sum = top.groupBy(*by).agg(F.sum(value).alias("_top"))
    total = entity_values.groupBy(*by).agg(F.sum(value).alias("_all"))
    return top_sum.join(total, by).select(*by, (F.col("_top") / F.col("_all")).alias(f"top{n}_share"))


def concentration_summary(entity_values: DataFrame, by: list[str], value: str, top: int = 10) -> DataFrame:
    """Entities, total, top-n share, HHI and Gini per group, over entity totals."""
    base = entity_values.groupBy(*by).agg(
        F.count("*").alias("items"), F.sum(value).alias("total_revenue"),
        (F.sum(F.col(value) * F.col(value)) / F.pow(F.sum(value), 2)).alias("hhi"))
    return (base.join(top_n_share(entity_values, by, value, top), by)
            .join(gini(entity_values, by, value), by))


def lorenz_curve(entity_values: DataFrame, by: list[str], value: str, points: int = 100) -> DataFrame:
    """Lorenz curve per group at population shares 0, 1/points, .., 1.

    Only positive values count.  The curve is the exact piecewise-linear one:
    the bottom q·n entities hold the values below their position plus the
    fractional part of the value they stop in.  Entities are reduced to one
    row per distinct value (count c, value mass c·x) and positioned with the
    distributed running sums, so no group is sorted in one task; each grid
    point is emitted by the one distinct value whose position range holds it.
    """
    positive = entity_values.where(F.col(value) > 0)
    per_value = positive.groupBy(*by, value).agg(F.count("*").alias("c")).withColumn(
        "m", F.col(value) * F.col("c"))
    ranked = weight_below(per_value, by, value, ["c", "m"])
    n, start, stop = F.col("c_total"), F.col("c_below"), F.col("c_below") + F.col("c")
    first_k = F.ceil(start * points / n).cast("int")
    last_k = (F.ceil(stop * points / n) - 1).cast("int")
    grid = ranked.where(last_k >= first_k).select(
        *by, value, "c_below", "m_below", "m_total", "c_total",
        F.explode(F.sequence(first_k, last_k)).alias("k"))
    pos = F.col("k") * F.col("c_total") / F.lit(points)
    inner = grid.select(
        *by, (F.col("k") / F.lit(points)).alias("population_share"),
        ((F.col("m_below") + (pos - F.col("c_below")) * F.col(value)) / F.col("m_total")).alias("value_share"))
    ends = per_value.groupBy(*by).agg(F.count("*").alias("_n")).select(
        *by, F.lit(1.0).alias("population_share"), F.lit(1.0).alias("value_share"))
    return inner.unionByName(ends)


def theil(df: DataFrame, by: list[str], value: str, group: str) -> DataFrame:
    """Theil T index per ``by`` with a decomposition over ``group``.

    T = mean((x/μ)·ln(x/μ)) = Σx·ln x / Σx − ln μ, so each level needs only
    n, Σx and Σx·ln x, all map-side combinable.  ``within`` is the unweighted
    mean of the group indices; ``between`` is the Theil index of the group
    means weighted by their value shares, Σ s_g·ln(μ_g/μ), so that the
    value-weighted within part plus ``between`` equals ``theil``.  Values
    must be positive; zeros and nulls are left out.
    """
    x = F.col(value)
    keyed = by or ["_all"]
    positive = df.where(x > 0).withColumn("_all", F.lit(1)) if not by else df.where(x > 0)
    per_group = positive.groupBy(*keyed, group).agg(
        F.count("*").alias("n"), F.sum(x).alias("s"), F.sum(x * F.log(x)).alias("sxl"))
    group_t = per_group.withColumn("t", F.col("sxl") / F.col("s") - F.log(F.col("s") / F.col("n")))
    # between = Σ (s_g/S)·ln(μ_g/μ) = Σ s_g·ln μ_g / S − ln μ, so one aggregate over
    # the per-group rows gives every part and the source is scanned once.
    total = group_t.groupBy(*keyed).agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("sxl").alias("sxl"),
        F.count("*").alias("groups"), F.avg("t").alias("within"),
        F.sum(F.col("s") * F.log(F.col("s") / F.col("n"))).alias("_slm"))
    mu = F.col("s") / F.col("n")
    return total.select(
        *by, F.col("n").alias("entities"), "groups",
        (F.col("sxl") / F.col("s") - F.log(mu)).alias("theil"), "within",
        (F.col("_slm") / F.col("s") - F.log(mu)).alias("between"))


def volatility(panel: DataFrame, by: list[str], entity: str, value: str) -> DataFrame:
    """Coefficient of variation (sample deviation over mean) per entity, ranked
    within ``by`` from most to least volatile (1 = most).  One row per entity
    goes into the ranking window, so its size is the number of entities."""
    per = panel.groupBy(*by, entity).agg(
        F.count(value).alias("observations"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("std"))
    cv = per.withColumn("cv", F.try_divide(F.col("std"), F.col("mean")))
    order = Window.partitionBy(*by).orderBy(F.col("cv").desc_nulls_last(), F.col(entity))
    return cv.withColumn("rank", F.row_number().over(order))
