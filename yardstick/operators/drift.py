"""Distribution drift between a reference and a current sample of model inputs.

Inputs are long tables (feature, value).  PSI uses the distinct reference
deciles as bin edges, a tiny (features × 11) table that is joined to the
values; KS and Wasserstein use empirical CDFs built from counts per distinct
value and the distributed running sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardstick.functions import stats as S
from yardstick.operators.ranks import exact_quantiles, quantiles_of_counts, weight_below
from yardstick.session import stored

DECILES = {f"q{i}": i / 10.0 for i in range(11)}


def decile_edges(reference: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Per key: the sorted distinct deciles (0%..100%, interpolated) of the reference."""
    return sorted_edges(exact_quantiles(reference, keys, value, DECILES), keys)


def sorted_edges(deciles: DataFrame, keys: list[str]) -> DataFrame:
    """The distinct deciles of each key as a sorted array ``edges``."""
    return deciles.select(*keys, F.array_sort(F.array_distinct(F.array(*[F.col(k) for k in DECILES]))).alias("edges"))


def bin_index(value, edges):
    """Index i with edges[i] ≤ v < edges[i+1] (the last bin closed); null outside [min, max]."""
    n = F.size(edges)
    below = F.size(F.filter(edges, lambda e: e <= value))
    inside = (value >= F.element_at(edges, 1)) & (value <= F.element_at(edges, -1))
    return F.when(inside & (n >= 2), F.least(below, n - 1) - 1)


def binned_counts(values: DataFrame, edges: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Counts per (keys, bin) of values inside the reference range."""
    tagged = values.join(edges, keys).withColumn("bin", bin_index(F.col(value), F.col("edges")))
    return tagged.where(F.col("bin").isNotNull()).groupBy(*keys, "bin").agg(F.count("*").alias("c"))


def psi_from_counts(ref: DataFrame, cur: DataFrame, edges: DataFrame, keys: list[str], floor: float = 1e-4) -> DataFrame:
    """Σ(c − r)·ln(c/r) over all bins (empty bins included) with shares floored at ``floor``;
    0 when the reference is constant (fewer than two edges)."""
    bins = edges.select(*keys, F.explode(F.sequence(F.lit(0), F.greatest(F.size("edges") - 2, F.lit(0)))).alias("bin"),
                        (F.size("edges") >= 2).alias("_ok"))
    r = ref.withColumn("rs", F.col("c") / F.sum("c").over(Window.partitionBy(*keys))).drop("c")
    c = cur.withColumn("cs", F.col("c") / F.sum("c").over(Window.partitionBy(*keys))).drop("c")
    full = bins.join(r, [*keys, "bin"], "left").join(c, [*keys, "bin"], "left")
    rs = F.greatest(F.coalesce("rs", F.lit(0.0)), F.lit(floor))
    cs = F.greatest(F.coalesce("cs", F.lit(0.0)), F.lit(floor))
    return full.groupBy(*keys).agg(F.sum(F.when(F.col("_ok"), (cs - rs) * F.log(cs / rs)).otherwise(0.0)).alias("psi"))


def value_counts(ref: DataFrame, cur: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """One row per distinct non-null value of either sample: its counts ``r`` (reference) and ``k`` (current),
    with the counts of smaller values and of all.

    Everything below is computed from this table, so each sample is read once."""
    both = (ref.select(*keys, value, F.lit(1).alias("r"), F.lit(0).alias("k"))
            .unionByName(cur.select(*keys, value, F.lit(0).alias("r"), F.lit(1).alias("k"))))
    per = both.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.sum("r").alias("r"), F.sum("k").alias("k"))
    return weight_below(per.withColumn("d", F.lit(1)), keys, value, ["r", "k", "d"])


def ks_and_wasserstein(counts: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Largest CDF gap with its asymptotic two-sided p-value, and the area between the CDFs, from ``value_counts``."""
    gap = (F.col("r_below") + F.col("r")) / F.col("r_total") - (F.col("k_below") + F.col("k")) / F.col("k_total")
    # The area needs the next distinct value.  ``d_below`` numbers the distinct
    # values of each key, so the next one is an equi-join on that number + 1,
    # not a window that would sort all distinct values of a key in one task.
    nxt = counts.select(*keys, (F.col("d_below") - 1).alias("d_below"), F.col(value).alias("_next"))
    cdf = counts.join(nxt, [*keys, "d_below"], "left").select(
        *keys, "r_total", "k_total", gap.alias("gap"), (F.col("_next") - F.col(value)).alias("width"))
    out = cdf.groupBy(*keys).agg(F.max(F.abs("gap")).alias("ks"), F.sum(F.abs("gap") * F.coalesce("width", F.lit(0.0))).alias("wasserstein"),
                                 F.first("r_total").alias("n_ref"), F.first("k_total").alias("n_cur"))
    en = F.col("n_ref") * F.col("n_cur") / (F.col("n_ref") + F.col("n_cur"))
    return out.withColumn("p_value", S.kolmogorov_sf(F.sqrt(en) * F.col("ks")))


def drift_report(reference: DataFrame, current: DataFrame, keys: list[str], value: str = "value",
                 min_rows: int = 50, psi_limit: float = 0.2, alpha: float = 0.05) -> DataFrame:
    """PSI, KS and Wasserstein per key; drifted when PSI > limit or KS p < alpha.
    Keys with fewer than ``min_rows`` values on either side are omitted."""
    counts = stored(value_counts(reference, current, keys, value).where(
        (F.col("r_total") >= min_rows) & (F.col("k_total") >= min_rows)), "value-counts")
    edges = sorted_edges(quantiles_of_counts(counts, keys, value, "r", DECILES), keys)
    binned = counts.join(edges, keys).withColumn("bin", bin_index(F.col(value), F.col("edges"))).where(F.col("bin").isNotNull())
    per_bin = binned.groupBy(*keys, "bin").agg(F.sum("r").alias("r"), F.sum("k").alias("k"))
    # Bins without values of either sample have equal shares and add nothing.
    rs, ks = [F.greatest(F.coalesce(F.try_divide(c, F.sum(c).over(Window.partitionBy(*keys))), F.lit(0.0)), F.lit(1e-4)) for c in "rk"]
    psi = per_bin.select(*keys, ((ks - rs) * F.log(ks / rs)).alias("part")).groupBy(*keys).agg(F.sum("part").alias("psi"))
    out = ks_and_wasserstein(counts, keys, value).join(psi, keys, "left").withColumn("psi", F.coalesce("psi", F.lit(0.0)))
    return out.select(*keys, "n_ref", "n_cur", "psi", "ks", "p_value", "wasserstein",
                      ((F.col("psi") > psi_limit) | (F.col("p_value") < alpha)).alias("drifted"))


def psi_equal_width(ref: DataFrame, cur: DataFrame, keys: list[str], value: str = "value", bins: int = 10,
                    eps: float = 1e-8) -> DataFrame:
    """PSI over ``bins`` equal-width bins of the pooled range of both samples per
    key: Σ (c − r)·ln(c/r) with ``eps`` added to every share (empty bins
    included); the last bin is closed.  0 when the pooled range is a point."""
    r = ref.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"), F.lit(1).alias("_r"))
    c = cur.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"), F.lit(0).alias("_r"))
    both = r.unionByName(c)
    span = both.groupBy(*keys).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    b = F.least(F.floor((F.col("_v") - F.col("_lo")) / width), F.lit(bins - 1)).cast("int")
    counted = both.join(span, keys).where(F.col("_hi") > F.col("_lo")).groupBy(*keys, b.alias("bin")).agg(
        F.sum("_r").alias("rc"), F.sum(1 - F.col("_r")).alias("cc"))
    grid = span.where(F.col("_hi") > F.col("_lo")).select(*keys, F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    full = grid.join(counted, [*keys, "bin"], "left").fillna(0, ["rc", "cc"])
    tot = Window.partitionBy(*keys)
    rs = F.col("rc") / F.sum("rc").over(tot) + eps
    cs = F.col("cc") / F.sum("cc").over(tot) + eps
    psi = full.select(*keys, ((cs - rs) * F.log(cs / rs)).alias("_t")).groupBy(*keys).agg(F.sum("_t").alias("psi"))
    flat = span.where(F.col("_hi") <= F.col("_lo")).select(*keys, F.lit(0.0).alias("psi"))
    return psi.unionByName(flat)
