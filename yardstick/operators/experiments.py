"""Experiment statistics as grouped aggregates.

Every estimator reduces rows to counts, means and co-moments per group and
arm in one shuffle (partial aggregation happens map-side), then evaluates
closed forms on that small table.  Tail probabilities and t quantiles are
the only Python step and run on the aggregated rows.  ``by`` names the
grouping columns (experiment, metric, segment, ...), so one job covers all
experiments at once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yardstick.functions import bootstrap as B
from yardstick.functions import resample as R
from yardstick.functions import stats as S


def arm_moments(df: DataFrame, by: list[str], arm: str, y: str) -> DataFrame:
    """n, mean and sample variance of ``y`` for arm 1 (treatment) and arm 0, per group."""
    a = F.col(arm)
    aggs = []
    for label, cond in (("1", a == 1), ("0", a == 0)):
        v = F.when(cond, F.col(y))
        aggs += [F.count(v).alias(f"n{label}"), F.avg(v).alias(f"m{label}"), F.var_samp(v).alias(f"v{label}")]
    return df.where(F.col(y).isNotNull()).groupBy(*by).agg(*aggs)


def welch_columns(alpha: float = 0.05) -> dict[str, Column]:
    """Welch test on columns n1, m1, v1, n0, m0, v0 of a moments table."""
    n1, m1, v1 = F.col("n1").cast("double"), F.col("m1"), F.col("v1")
    n0, m0, v0 = F.col("n0").cast("double"), F.col("m0"), F.col("v0")
    a1, a0 = F.try_divide(v1, n1), F.try_divide(v0, n0)
    se = F.sqrt(a1 + a0)
    diff = m1 - m0
    t = F.try_divide(diff, se)
    dfree = F.try_divide(F.pow(a1 + a0, 2), F.try_divide(a1 * a1, n1 - 1) + F.try_divide(a0 * a0, n0 - 1))
    return {"diff": diff, "se": se, "t": t, "df": dfree}


def welch_test(df: DataFrame, by: list[str], arm: str, y: str, alpha: float = 0.05) -> DataFrame:
    """Welch t-test per group: t, Satterthwaite df, two-sided p, t interval, lift in percent, verdict.

    SHIP when p < alpha and the difference is positive, NO SHIP when p < alpha
    and negative, INCONCLUSIVE otherwise.
    """
    return welch_from_moments(arm_moments(df, by, arm, y), alpha)


def welch_from_moments(moments: DataFrame, alpha: float = 0.05) -> DataFrame:
    cols = welch_columns(alpha)
    out = moments.withColumns(cols)
    out = out.withColumn("p_value", S.t_two_sided_p(F.col("t"), F.col("df")))
    out = out.withColumn("_q", S.t_ppf(F.lit(1 - alpha / 2), F.col("df")))
    out = out.withColumns({
        "ci_low": F.col("diff") - F.col("_q") * F.col("se"),
        "ci_high": F.col("diff") + F.col("_q") * F.col("se"),
        "lift_pct": 100.0 * F.try_divide(F.col("diff"), F.col("m0")),
        "verdict": verdict(F.col("p_value"), F.col("diff"), alpha),
    })
    return out.drop("_q")


def verdict(p: Column, diff: Column, alpha: float = 0.05) -> Column:
    return (F.when((p < alpha) & (diff > 0), "SHIP").when((p < alpha) & (diff < 0), "NO SHIP")
            .otherwise("INCONCLUSIVE"))


def cuped_effect(df: DataFrame, by: list[str], arm: str, y: str, x: str, alpha: float = 0.05) -> DataFrame:
    """CUPED: Welch test on y − θ(x − mean x), θ = cov(y, x) / var(x) pooled over arms.

    The adjusted arm means and variances follow from per-arm co-moments, so
    the adjusted column is never materialised: one aggregate per group.
    """
    rows = df.where(F.col(y).isNotNull() & F.col(x).isNotNull())
    a = F.col(arm)
    aggs = [F.covar_samp(y, x).alias("cov"), F.var_samp(x).alias("varx"), F.corr(y, x).alias("rho"),
            F.avg(x).alias("mx")]
    for label, cond in (("1", a == 1), ("0", a == 0)):
        yy, xx = F.when(cond, F.col(y)), F.when(cond, F.col(x))
        aggs += [F.count(yy).alias(f"n{label}"), F.avg(yy).alias(f"my{label}"), F.avg(xx).alias(f"mx{label}"),
                 F.var_samp(yy).alias(f"vy{label}"), F.var_samp(xx).alias(f"vx{label}"),
                 F.covar_samp(yy, xx).alias(f"c{label}")]
    mom = rows.groupBy(*by).agg(*aggs)
    theta = F.when(F.col("varx") > 0, F.col("cov") / F.col("varx")).otherwise(F.lit(0.0))
    mom = mom.withColumn("theta", theta)
    th = F.col("theta")
    adj = {}
    for label in ("1", "0"):
        adj[f"m{label}"] = F.col(f"my{label}") - th * (F.col(f"mx{label}") - F.col("mx"))
        adj[f"v{label}"] = F.col(f"vy{label}") - 2 * th * F.col(f"c{label}") + th * th * F.col(f"vx{label}")
    out = welch_from_moments(mom.withColumns(adj), alpha)
    return out.withColumns({
        "variance_reduction_pct": 100.0 * F.col("rho") * F.col("rho"),
        "weak_covariate": F.abs(F.col("rho")) < 0.1,
    })


def post_stratified_effect(df: DataFrame, by: list[str], arm: str, y: str, stratum: str) -> DataFrame:
    """Post-stratified effect Σ w_s (mean1_s − mean0_s) with w_s the stratum's row share.

    Strata with fewer than two rows in either arm are skipped and the
    remaining weights are not renormalised.  Normal interval ± 1.96·se.
    """
    rows = df.where(F.col(y).isNotNull())
    per = arm_moments(rows, [*by, stratum], arm, y).withColumn("ns", F.col("n1") + F.col("n0"))
    total = Window.partitionBy(*by)
    per = per.withColumn("w", F.col("ns") / F.sum("ns").over(total))
    used = per.where((F.col("n1") >= 2) & (F.col("n0") >= 2))
    out = used.groupBy(*by).agg(
        F.count("*").cast("int").alias("strata_used"),
        F.sum(F.col("w") * (F.col("m1") - F.col("m0"))).alias("effect"),
        F.sqrt(F.sum(F.col("w") * F.col("w") * (F.col("v1") / F.col("n1") + F.col("v0") / F.col("n0")))).alias("se"),
    )
    out = out.withColumn("z", F.try_divide(F.col("effect"), F.col("se")))
    return out.withColumns({
        "p_value": S.normal_two_sided_p(F.col("z")),
        "ci_low": F.col("effect") - 1.96 * F.col("se"),
        "ci_high": F.col("effect") + 1.96 * F.col("se"),
    })


def regression_adjusted_effect(df: DataFrame, by: list[str], arm: str, y: str, x: str,
                               alpha: float = 0.05) -> DataFrame:
    """OLS of y on (1, arm, x): the arm coefficient, classical error, t, p and interval.

    Solved from centred co-moments (Frisch-Waugh), which Spark accumulates
    stably; residual variance uses n − 3 degrees of freedom.
    """
    rows = df.where(F.col(y).isNotNull() & F.col(x).isNotNull()).withColumn("_t", F.col(arm).cast("double"))
    mom = rows.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.var_samp("_t").alias("stt"), F.var_samp(x).alias("sxx"), F.var_samp(y).alias("syy"),
        F.covar_samp("_t", x).alias("stx"), F.covar_samp("_t", y).alias("sty"), F.covar_samp(x, y).alias("sxy"),
    )
    det = F.col("stt") * F.col("sxx") - F.col("stx") * F.col("stx")
    bt = F.try_divide(F.col("sty") * F.col("sxx") - F.col("stx") * F.col("sxy"), det)
    bx = F.try_divide(F.col("sxy") * F.col("stt") - F.col("stx") * F.col("sty"), det)
    n = F.col("n").cast("double")
    rss = (n - 1) * (F.col("syy") - F.col("bt") * F.col("sty") - F.col("bx") * F.col("sxy"))
    out = mom.withColumns({"bt": bt, "bx": bx})
    out = out.withColumn("sigma2", F.try_divide(rss, n - 3))
    out = out.withColumn("se", F.sqrt(F.try_divide(F.col("sigma2") * F.col("sxx"), (n - 1) * det)))
    out = out.withColumns({"coef": F.col("bt"), "t": F.try_divide(F.col("bt"), F.col("se")),
                           "_df": (n - 3)})
    out = out.withColumn("p_value", S.t_two_sided_p(F.col("t"), F.col("_df")))
    out = out.withColumn("_q", S.t_ppf(F.lit(1 - alpha / 2), F.col("_df")))
    return out.withColumns({"ci_low": F.col("coef") - F.col("_q") * F.col("se"),
                            "ci_high": F.col("coef") + F.col("_q") * F.col("se")})


def sequential_welch(df: DataFrame, by: list[str], period: str, arm: str, y: str,
                     min_rows: int = 3) -> DataFrame:
    """Welch test on all rows up to each period (no alpha spending).

    Per-period moments are combined cumulatively on the small per-period
    table: n, Σn·m and Σ(M2 + n·m²) give the running mean and variance.
    Periods where either arm has fewer than ``min_rows`` rows are omitted.
    """
    per = arm_moments(df, [*by, period], arm, y)
    run = Window.partitionBy(*by).orderBy(period).rowsBetween(Window.unboundedPreceding, 0)
    cum = {}
    for label in ("1", "0"):
        n, m, v = F.col(f"n{label}"), F.col(f"m{label}"), F.coalesce(F.col(f"v{label}"), F.lit(0.0))
        s1 = F.sum(F.coalesce(n * m, F.lit(0.0))).over(run)
        s2 = F.sum(F.coalesce((n - 1) * v + n * m * m, F.lit(0.0))).over(run)
        cn = F.sum(n).over(run)
        cum[f"_n{label}"], cum[f"_s1{label}"], cum[f"_s2{label}"] = cn, s1, s2
    c = per.select(*by, period, *[e.alias(k) for k, e in cum.items()])
    for label in ("1", "0"):
        n = F.col(f"_n{label}").cast("double")
        mean = F.col(f"_s1{label}") / n
        c = c.withColumns({f"n{label}": F.col(f"_n{label}"), f"m{label}": mean,
                           f"v{label}": F.greatest(F.lit(0.0), (F.col(f"_s2{label}") - n * mean * mean) / (n - 1))})
    c = c.where((F.col("n1") >= min_rows) & (F.col("n0") >= min_rows))
    return welch_from_moments(c)


def early_stopping_bias(df: DataFrame, by: list[str], period: str, arm: str, y: str) -> DataFrame:
    """Cumulative lift minus the lift of the last period alone."""
    rows = df.where(F.col(y).isNotNull())
    last = rows.groupBy(*by).agg(F.max(period).alias("_last"))
    tagged = rows.join(last, by)
    a = F.col(arm)
    is_last = F.col(period) == F.col("_last")
    out = tagged.groupBy(*by).agg(
        (F.avg(F.when(a == 1, F.col(y))) - F.avg(F.when(a == 0, F.col(y)))).alias("cumulative_lift"),
        (F.avg(F.when((a == 1) & is_last, F.col(y))) - F.avg(F.when((a == 0) & is_last, F.col(y)))).alias("last_week_lift"),
    )
    return out.withColumn("bias", F.col("cumulative_lift") - F.col("last_week_lift"))


def lifts_by_period(df: DataFrame, by: list[str], period: str, arm: str, y: str) -> DataFrame:
    rows = df.where(F.col(y).isNotNull())
    a = F.col(arm)
    return rows.groupBy(*by, period).agg(
        (F.avg(F.when(a == 1, F.col(y))) - F.avg(F.when(a == 0, F.col(y)))).alias("lift"))


def novelty_decay(df: DataFrame, by: list[str], period: str, arm: str, y: str) -> DataFrame:
    """Fit period lifts to a + b·exp(−k(w − 1)) and test b (novelty) per group.

    The per-period lift table has one row per period, so each group's fit
    runs on a handful of rows: for fixed k the curve is linear in (a, b), so
    k is searched on a fine grid and refined, keeping the global minimum.
    """
    lifts = lifts_by_period(df, by, period, arm, y).where(F.col("lift").isNotNull())
    schema = T.StructType([*[df.schema[c] for c in by],
                           T.StructField("weeks", T.IntegerType()), T.StructField("a", T.DoubleType()),
                           T.StructField("b", T.DoubleType()), T.StructField("k", T.DoubleType()),
                           T.StructField("p_value", T.DoubleType())])
    out = lifts.groupBy(*by).applyInPandas(_fit_novelty(by, period), schema)
    return out.withColumns({"novelty": (F.col("b") > 0) & (F.col("p_value") < 0.05),
                            "lasting_effect": F.col("a")})


def _fit_novelty(by, period):
    import numpy as np
    import pandas as pd

    from yardstick.functions.distributions import t_sf_two_sided

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(period)
        w = pdf[period].to_numpy(dtype="float64")
        z = pdf["lift"].to_numpy(dtype="float64")
        keys = {c: pdf[c].iloc[0] for c in by}
        n = len(z)
        fallback = dict(keys, weeks=n, a=float(z[-1]) if n else float("nan"), b=0.0, k=0.0, p_value=1.0)
        if n < 4:
            return pd.DataFrame([fallback])

        def solve(k):
            e = np.exp(-k * (w - 1.0))
            X = np.column_stack([np.ones(n), e])
            coef, *_ = np.linalg.lstsq(X, z, rcond=None)
            r = z - X @ coef
            return float(r @ r), coef

        grid = np.geomspace(1e-3, 50.0, 400)
        sse = [solve(k)[0] for k in grid]
        i = int(np.argmin(sse))
        lo, hi = grid[max(i - 1, 0)], grid[min(i + 1, len(grid) - 1)]
        g = (math.sqrt(5) - 1) / 2
        c1, c2 = hi - g * (hi - lo), lo + g * (hi - lo)
        for _ in range(100):
            if solve(c1)[0] < solve(c2)[0]:
                hi = c2
            else:
                lo = c1
            c1, c2 = hi - g * (hi - lo), lo + g * (hi - lo)
        k = 0.5 * (lo + hi)
        best, coef = solve(k)
        if sse[i] < best:
            k = grid[i]
            best, coef = solve(k)
        a, b = float(coef[0]), float(coef[1])
        if not (np.isfinite(a) and np.isfinite(b) and np.isfinite(best)):
            return pd.DataFrame([fallback])
        e = np.exp(-k * (w - 1.0))
        J = np.column_stack([np.ones(n), e, -b * (w - 1.0) * e])
        sigma2 = best / (n - 3)
        gram = J.T @ J
        # A near-flat curve (tiny k) makes a and b unidentifiable: no evidence for b.
        if not np.isfinite(gram).all() or np.linalg.cond(gram) > 1e12:
            se_b = float("nan")
        else:
            cov = sigma2 * np.linalg.inv(gram)
            se_b = math.sqrt(cov[1, 1]) if cov[1, 1] > 0 else float("nan")
        p = t_sf_two_sided(b / se_b, n - 3) if se_b and np.isfinite(se_b) and se_b > 0 else 1.0
        return pd.DataFrame([dict(keys, weeks=n, a=a, b=b, k=float(k), p_value=float(p))])

    return fit


def bootstrap_null_test(df: DataFrame, by: list[str], arm: str, y: str) -> DataFrame:
    """Bootstrap p-value of the mean difference under the null of one pooled distribution: the share
    of resamples, both arms drawn from all rows at their own sizes, that differ at least as much as observed."""
    a, value = F.col(arm), F.col(y)
    found = df.where(value.isNotNull() & a.isin(0, 1)).groupBy(*by).agg(
        F.count_if(a == 1).cast("double").alias("n1"), F.count_if(a == 0).cast("double").alias("n0"),
        (F.avg(F.when(a == 1, value)) - F.avg(F.when(a == 0, value))).alias("observed"), *B.moments(value, "all"))
    shape = B.difference(B.mean_cumulants("all", F.col("n1")), B.mean_cumulants("all", F.col("n0")))
    return found.select(*by, "observed", B.two_sided_share(F.col("observed"), *shape).alias("p_value"))


def minimum_detectable_effect(values: DataFrame, by: list[str], y: str, sizes=(1000, 5000, 10000, 50000, 100000),
                              z_alpha: float = S.Z975, z_power: float = S.Z80) -> DataFrame:
    """(z_α/2 + z_β)·sqrt(2s²/n) per group and sample size n per arm; relative to the mean."""
    mom = values.groupBy(*by).agg(F.avg(y).alias("mean"), F.var_samp(y).alias("variance"))
    out = mom.withColumn("n_per_arm", F.explode(F.array(*[F.lit(int(n)).cast("bigint") for n in sizes])))
    out = out.withColumn("mde", (z_alpha + z_power) * F.sqrt(2.0 * F.col("variance") / F.col("n_per_arm")))
    return out.withColumn("relative_mde", F.try_divide(F.col("mde"), F.col("mean")))


def proportion_table(units: DataFrame, by: list[str], arm: str, converted: str) -> DataFrame:
    """Users and conversions per group and arm."""
    return units.groupBy(*by, arm).agg(F.count("*").alias("users"),
                                       F.sum(F.col(converted).cast("long")).alias("conversions"))


def two_proportion_columns(na: Column, xa: Column, nb: Column, xb: Column) -> dict[str, Column]:
    """2×2 chi-square without continuity correction, unpooled interval and Cohen's h."""
    na, nb = na.cast("double"), nb.cast("double")
    ra, rb = F.try_divide(xa, na), F.try_divide(xb, nb)
    n = na + nb
    x = xa + xb
    p = F.try_divide(x, n)
    # Pearson chi-square of the 2x2 table, written via the pooled rate.
    chi = F.try_divide(F.pow(rb - ra, 2), p * (1 - p) * (F.lit(1.0) / na + F.lit(1.0) / nb))
    clip = lambda r: F.least(F.greatest(r, F.lit(1e-9)), F.lit(1 - 1e-9))
    h = 2 * F.asin(F.sqrt(clip(rb))) - 2 * F.asin(F.sqrt(clip(ra)))
    half = S.Z975 * F.sqrt(ra * (1 - ra) / na + rb * (1 - rb) / nb)
    return {"rate_a": ra, "rate_b": rb, "lift": rb - ra, "chi_square": chi,
            "ci_low": rb - ra - half, "ci_high": rb - ra + half, "cohens_h": h,
            "_nbar": (na + nb) / 2.0}


def proportion_test(table: DataFrame) -> DataFrame:
    """Adds p_value (chi-square, 1 df) and power Φ(|h|·sqrt(n̄/2) − z) to a two-proportion table."""
    out = table.withColumn("p_value", S.chi2_sf(F.col("chi_square"), F.lit(1.0)))
    return out.withColumn("power", S.norm_cdf(F.abs(F.col("cohens_h")) * F.sqrt(F.col("_nbar") / 2.0) - S.Z975)).drop("_nbar")


def empirical_power(df: DataFrame, by: list[str], y: str, n: int = 10000, lift: float = 0.02,
                    replicates: int = 500, alpha: float = 0.05, seed: int = 11) -> DataFrame:
    """Share of resamples in which a multiplicative ``lift`` is detected by a Welch test.

    Each replicate draws a control and a treatment sample of size ``n`` from
    the real values (Poisson weights with mean n / N over a value
    histogram) and scales the treatment sample by (1 + lift).
    """
    rows = df.where(F.col(y).isNotNull())
    stats_ = rows.groupBy(*by).agg(F.count("*").alias("N"), F.avg(y).alias("_c"))
    values = rows.groupBy(*by, y).agg(F.count("*").alias("c")).join(stats_, by)
    values = values.withColumns({"_lam": F.col("c") * F.lit(float(n)) / F.col("N"),
                                 "_yt": F.col(y) * (1.0 + lift)})
    sums = R.replicate_sums(values, by, [y], {"t": ("_lam", "_yt"), "c": ("_lam", y)}, replicates, seed, "_c")
    n1, m1, v1 = R.weighted_mean_var("t")
    n0, m0, v0 = R.weighted_mean_var("c")
    mom = sums.select(*by, "r", n1.alias("n1"), m1.alias("m1"), v1.alias("v1"),
                      n0.alias("n0"), m0.alias("m0"), v0.alias("v0"))
    tested = welch_from_moments(mom, alpha)
    return tested.groupBy(*by).agg(
        F.lit(int(n)).cast("bigint").alias("n_per_arm"), F.lit(float(lift)).alias("lift"),
        F.count("*").alias("iterations"),
        F.avg(F.when(F.col("p_value") < alpha, 1.0).otherwise(0.0)).alias("power"))


def aa_calibration(control: DataFrame, by: list[str], key: str, y: str, iterations: int = 1000,
                   alpha: float = 0.05, seed: int = 5, blocks: int = 1000) -> DataFrame:
    """False-positive rate of the Welch test over random halvings of a control group.

    Rows are dealt once into ``blocks`` random blocks by a hash of their key; each iteration halves
    the blocks, so its work does not grow with the rows. Calibrated when the rate lies within [0.03, 0.07].
    """
    rows = control.where(F.col(y).isNotNull()).select(*by, key, F.col(y).cast("double").alias("_y"))
    centre = rows.groupBy(*by).agg(F.avg("_y").alias("_c"))
    d = F.col("_y") - F.col("_c")
    dealt = rows.join(centre, by).groupBy(*by, F.floor(R.uniform(seed, F.col(key)) * blocks).alias("_block")).agg(
        F.count("*").cast("double").alias("_n"), F.sum(d).alias("_s1"), F.sum(d * d).alias("_s2"))
    reps = dealt.withColumn("iteration", R.replicate_ids(iterations))
    first = R.uniform(seed + 1, F.col("_block"), F.col("iteration")) < 0.5
    halves = reps.groupBy(*by, "iteration").agg(*[F.sum(F.when(side, F.col(f"_{v}")).otherwise(0.0)).alias(f"{tag}_{w}")
                                                  for tag, side in (("t", first), ("c", ~first))
                                                  for v, w in (("n", "w"), ("s1", "s1"), ("s2", "s2"))])
    sides = [c.alias(f"{name}{arm}") for arm, tag in ((1, "t"), (0, "c")) for name, c in zip("nmv", R.weighted_mean_var(tag), strict=True)]
    tested = welch_from_moments(halves.select(*by, "iteration", *sides), alpha)
    return tested.groupBy(*by).agg(
        F.count("*").alias("iterations"),
        F.avg(F.when(F.col("p_value") < alpha, 1.0).otherwise(0.0)).alias("false_positive_rate"),
        F.avg("p_value").alias("mean_p_value"),
    ).withColumn("calibrated", F.col("false_positive_rate").between(0.03, 0.07))


def price_test(df: DataFrame, by: list[str], arm: str, converted: str, revenue: str,
               control: str, test: str) -> DataFrame:
    """Control against test arm per group: visitors, conversion rate and revenue
    per visitor of each arm, and the pooled two-proportion z of control minus
    test with its two-sided p-value (null when an arm is empty or the pooled
    rate is 0 or 1)."""
    rows = df.where(F.col(arm).isin(control, test))
    aggs = []
    for side, tag in ((control, "control"), (test, "test")):
        hit = F.col(arm) == side
        aggs += [F.count_if(hit).alias(f"{tag}_visitors"),
                 F.count_if(hit & F.col(converted)).alias(f"_{tag}_conv"),
                 F.sum(F.when(hit, F.coalesce(F.col(revenue).cast("double"), F.lit(0.0)))).alias(f"_{tag}_rev")]
    per = rows.groupBy(*by).agg(*aggs)
    nc, nt = F.col("control_visitors").cast("double"), F.col("test_visitors").cast("double")
    pc, pt = F.try_divide(F.col("_control_conv"), nc), F.try_divide(F.col("_test_conv"), nt)
    pooled = F.try_divide(F.col("_control_conv") + F.col("_test_conv"), nc + nt)
    se = F.sqrt(pooled * (1 - pooled) * (1 / nc + 1 / nt))
    z = F.when((nc > 0) & (nt > 0) & (pooled > 0) & (pooled < 1), (pc - pt) / se)
    return per.select(*by, "control_visitors", "test_visitors", pc.alias("control_rate"), pt.alias("test_rate"),
                      F.try_divide(F.col("_control_rev"), nc).alias("control_revenue_per_visitor"),
                      F.try_divide(F.col("_test_rev"), nt).alias("test_revenue_per_visitor"),
                      z.alias("z"), S.normal_two_sided_p(z).alias("p_value"))
