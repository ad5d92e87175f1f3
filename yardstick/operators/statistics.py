"""Statistics over tables: summaries, correlations, contingency and rank tests.

Moments and co-moments are single aggregates; quantiles use Spark's exact
``percentile`` (linear interpolation between order statistics); ranks come
from the distributed running counts in ``yardstick.operators.ranks``.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardstick.functions import stats as S
from yardstick.operators.ranks import average_ranks, exact_quantiles, weight_below


def describe(df: DataFrame, by: list[str], variables: list[str]) -> DataFrame:
    """Count, mean, sample deviation, quartiles, range, skewness and excess kurtosis
    per group and variable, nulls dropped (population moment ratios).

    Moments are one map-side combined aggregate; quartiles are exact order
    statistics from the distributed running counts, so a group holding most
    rows is never buffered in one task."""
    long = df.select(*by, *[F.col(v).cast("double") for v in variables]).unpivot(
        by, variables, "variable", "value").where(F.col("value").isNotNull())
    v = F.col("value")
    moments = long.groupBy(*by, "variable").agg(
        F.count("*").alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"),
        F.skewness(v).alias("skewness"), F.kurtosis(v).alias("kurtosis"))
    quartiles = exact_quantiles(long, [*by, "variable"], "value", {"q25": 0.25, "median": 0.5, "q75": 0.75})
    return moments.join(quartiles, [*by, "variable"]).select(
        *by, "variable", "count", "mean", "std", "min", "q25", "median", "q75", "max", "skewness", "kurtosis")


def iqr_fences(df: DataFrame, by: list[str], value: str, k: float = 1.5) -> DataFrame:
    """Per group: q25 − k·IQR and q75 + k·IQR (interpolated exact quartiles)."""
    q = exact_quantiles(df, by, value, {"_q1": 0.25, "_q3": 0.75})
    iqr = F.col("_q3") - F.col("_q1")
    return q.select(*by, (F.col("_q1") - k * iqr).alias("lower_fence"), (F.col("_q3") + k * iqr).alias("upper_fence"))


def iqr_outliers(df: DataFrame, by: list[str], value: str, k: float = 1.5) -> DataFrame:
    """Rows strictly outside their group's IQR fences."""
    fences = iqr_fences(df, by, value, k)
    joined = df.where(F.col(value).isNotNull()).join(fences, by)
    return joined.where((F.col(value) < F.col("lower_fence")) | (F.col(value) > F.col("upper_fence")))


def pairwise_correlations(df: DataFrame, metrics: list[str], bonferroni_pairs: int | None = None,
                          redundant_above: float = 0.8, alpha: float = 0.05) -> DataFrame:
    """Pearson r, t-test p and flags for every unordered pair (a < b by name).

    Each pair uses the rows where both values are present; all pairs come
    from one aggregate.
    """
    pairs = list(combinations(sorted(metrics), 2))
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [F.count_if(both).alias(f"n{i}"), F.corr(a, b).alias(f"r{i}")]
    wide = df.agg(*aggs)
    long = wide.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("metric_a"), F.lit(b).alias("metric_b"), F.col(f"n{i}").alias("n"),
                 F.col(f"r{i}").alias("r")) for i, (a, b) in enumerate(pairs)])))
    n = F.col("n").cast("double")
    t = F.col("r") * F.sqrt(F.try_divide(n - 2, 1 - F.col("r") * F.col("r")))
    out = long.withColumn("p_value", F.when(F.abs(F.col("r")) >= 1.0, F.lit(0.0)).otherwise(
        S.t_two_sided_p(t, n - 2)))
    m = bonferroni_pairs or len(pairs)
    return out.withColumns({"significant": F.col("p_value") < alpha / m,
                            "redundant": F.abs(F.col("r")) > redundant_above})


def first_component_weights(df: DataFrame, metrics: list[str]) -> DataFrame:
    """Weights |loading| / Σ|loading| of the first principal component of the
    standardised metrics (sample deviation), with each metric's mean and deviation.

    MLlib computes the covariance of the standardised vectors distributedly;
    only the k×k result reaches the driver.
    """
    from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler

    vec = VectorAssembler(inputCols=metrics, outputCol="_v").transform(df).select("_v")
    scaled = StandardScaler(inputCol="_v", outputCol="_z", withMean=True, withStd=True).fit(vec).transform(vec)
    pcs = PCA(k=1, inputCol="_z", outputCol="_p").fit(scaled).pc.toArray()[:, 0]
    total = float(sum(abs(x) for x in pcs))
    weights = {m: abs(float(x)) / total for m, x in zip(metrics, pcs)}
    moments = df.agg(*[F.struct(F.avg(m).alias("mean"), F.stddev_samp(m).alias("std")).alias(m) for m in metrics])
    return moments.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"{m}.mean").alias("mean"), F.col(f"{m}.std").alias("std"),
                 F.lit(weights[m]).alias("weight")) for m in metrics])))


def rank_correlation(df: DataFrame, by: list[str], x: str, y: str) -> DataFrame:
    """Spearman correlation (average ranks for ties) per group.

    Both columns are ranked with the distributed rank helper and joined back
    on a row key, then correlated with ``corr``.
    """
    keyed = df.select(*by, x, y).where(F.col(x).isNotNull() & F.col(y).isNotNull()) \
        .withColumn("_row", F.monotonically_increasing_id())
    rx = average_ranks(keyed, by, x).select(*by, x, F.col("avg_rank").alias("_rx"))
    ry = average_ranks(keyed, by, y).select(*by, y, F.col("avg_rank").alias("_ry"))
    ranked = keyed.join(rx, [*by, x]).join(ry, [*by, y])
    return ranked.groupBy(*by).agg(F.corr("_rx", "_ry").alias("spearman"))


def contingency_test(df: DataFrame, factor: str, outcome: str) -> DataFrame:
    """Chi-square test of independence (Yates only for 2×2) with bias-corrected Cramér's V.

    Counts are taken on the dense level grid: levels of both variables seen
    anywhere, missing cells as 0.
    """
    cells = df.groupBy(F.col(factor).alias("a"), F.col(outcome).alias("b")).agg(F.count("*").alias("o"))
    rows = cells.groupBy("a").agg(F.sum("o").alias("ra"))
    cols = cells.groupBy("b").agg(F.sum("o").alias("cb"))
    # Every (level, outcome) pair: both sides are per-level totals, so the grid is levels × outcomes.
    grid = rows.join(cols, F.lit(True))
    full = grid.join(cells, ["a", "b"], "left").withColumn("o", F.coalesce("o", F.lit(0)))
    sizes = full.agg(F.sum("o").alias("n"), F.count_distinct("a").alias("k_a"), F.count_distinct("b").alias("k_b"))
    full = full.join(sizes, F.lit(True))
    e = F.col("ra") * F.col("cb") / F.col("n")
    yates = (F.col("k_a") == 2) & (F.col("k_b") == 2)
    dev = F.when(yates, F.greatest(F.abs(F.col("o") - e) - 0.5, F.lit(0.0))).otherwise(F.abs(F.col("o") - e))
    stat = full.groupBy("n", "k_a", "k_b").agg(F.sum(dev * dev / e).alias("chi_square"))
    n, r, c = F.col("n").cast("double"), F.col("k_a").cast("double"), F.col("k_b").cast("double")
    phi2 = F.col("chi_square") / n
    phi2c = F.greatest(F.lit(0.0), phi2 - (r - 1) * (c - 1) / (n - 1))
    rc = r - F.pow(r - 1, 2) / (n - 1)
    cc = c - F.pow(c - 1, 2) / (n - 1)
    v = F.sqrt(F.try_divide(phi2c, F.least(rc - 1, cc - 1)))
    dfree = ((F.col("k_a") - 1) * (F.col("k_b") - 1)).cast("int")
    return stat.select(F.col("chi_square"), dfree.alias("df"),
                       S.chi2_sf(F.col("chi_square"), dfree.cast("double")).alias("p_value"),
                       v.alias("cramers_v"))


def one_way_anova(df: DataFrame, group: str, y: str) -> DataFrame:
    """F test of equal means across groups."""
    per = df.where(F.col(y).isNotNull()).groupBy(group).agg(
        F.count("*").alias("n"), F.avg(y).alias("m"), F.var_samp(y).alias("v"))
    tot = per.agg(F.sum("n").alias("big_n"), (F.sum(F.col("n") * F.col("m")) / F.sum("n")).alias("gm"),
                  F.count("*").alias("k"),
                  F.sum(F.coalesce((F.col("n") - 1) * F.col("v"), F.lit(0.0))).alias("ssw"))
    ssb = per.join(tot, F.lit(True)).groupBy("big_n", "k", "ssw").agg(
        F.sum(F.col("n") * F.pow(F.col("m") - F.col("gm"), 2)).alias("ssb"))
    d1, d2 = (F.col("k") - 1), (F.col("big_n") - F.col("k"))
    f = F.try_divide(F.col("ssb") / d1, F.col("ssw") / d2)
    return ssb.select(F.lit("anova").alias("test"), f.alias("statistic"), d1.cast("int").alias("df_between"),
                      d2.cast("int").alias("df_within"),
                      S.f_sf(f, d1.cast("double"), d2.cast("double")).alias("p_value"))


def rank_sums(df: DataFrame, group: str, y: str) -> tuple[DataFrame, DataFrame]:
    """(per-group n and rank sum, overall N and tie term Σ(t³ − t)) of average ranks."""
    values = df.where(F.col(y).isNotNull()).select(group, y)
    ranks = average_ranks(values, [], y).select(y, "avg_rank", F.col("n").alias("t"))
    per = values.join(ranks, y).groupBy(group).agg(F.count("*").alias("n"), F.sum("avg_rank").alias("rsum"))
    ties = ranks.agg(F.sum("t").alias("big_n"), F.sum(F.pow(F.col("t"), 3) - F.col("t")).alias("tie"))
    return per, ties


def kruskal_wallis(df: DataFrame, group: str, y: str) -> DataFrame:
    """Tie-corrected Kruskal-Wallis H with a chi-square p on groups − 1 df."""
    per, ties = rank_sums(df, group, y)
    joined = per.join(ties, F.lit(True))
    N = F.col("big_n").cast("double")
    h = joined.groupBy("big_n", "tie").agg(
        (12.0 / (N * (N + 1)) * F.sum(F.col("rsum") * F.col("rsum") / F.col("n")) - 3 * (N + 1)).alias("h_raw"),
        F.count("*").alias("k"))
    corr = 1 - F.col("tie") / (F.pow(N, 3) - N)
    h = h.withColumn("h", F.try_divide(F.col("h_raw"), corr))
    return h.select(F.lit("kruskal").alias("test"), F.col("h").alias("statistic"),
                    (F.col("k") - 1).cast("int").alias("df_between"), F.lit(None).cast("int").alias("df_within"),
                    S.chi2_sf(F.col("h"), (F.col("k") - 1).cast("double")).alias("p_value"))


def dunn_pairs(df: DataFrame, group: str, y: str) -> DataFrame:
    """Dunn's pairwise mean-rank z tests, Bonferroni-adjusted, with the Kruskal-Wallis H repeated."""
    per, ties = rank_sums(df, group, y)
    per = per.withColumn("mr", F.col("rsum") / F.col("n"))
    a = per.select(F.col(group).alias("type_a"), F.col("n").alias("na"), F.col("mr").alias("ma"))
    b = per.select(F.col(group).alias("type_b"), F.col("n").alias("nb"), F.col("mr").alias("mb"))
    pairs = a.join(b, F.col("type_a") < F.col("type_b")).join(ties, F.lit(True))
    N = F.col("big_n").cast("double")
    tcorr = F.col("tie") / (12.0 * (N - 1))
    z = (F.col("ma") - F.col("mb")) / F.sqrt((N * (N + 1) / 12.0 - tcorr) * (1.0 / F.col("na") + 1.0 / F.col("nb")))
    # The pair table has one row per pair of groups; its size is the Bonferroni factor.
    out = pairs.withColumn("z", z).withColumn("_m", F.count("*").over(Window.partitionBy()))
    out = out.withColumn("p_adj", F.least(F.lit(1.0), S.normal_two_sided_p(F.col("z")) * F.col("_m")))
    kw = kruskal_wallis(df, group, y).select(F.col("statistic").alias("h"), F.col("p_value").alias("h_p"))
    return out.join(kw, F.lit(True)).select("type_a", "type_b", "z", "p_adj", "h", "h_p")


def pooled_t_test(df: DataFrame, by: list[str], arm: str, y: str, a: str, b: str) -> DataFrame:
    """Two-sample t test with the pooled variance (equal-variance Student t) of
    mean(a) − mean(b) per group, two-sided, with Cohen's d on the same pooled
    deviation.  Only rows whose arm is ``a`` or ``b`` and whose value is set count."""
    rows = df.where(F.col(arm).isin(a, b) & F.col(y).isNotNull())
    per = rows.groupBy(*by).agg(*[agg for side in (a, b) for agg in (
        F.count(F.when(F.col(arm) == side, 1)).alias(f"n_{side}"),
        F.avg(F.when(F.col(arm) == side, F.col(y))).alias(f"mean_{side}"),
        F.var_samp(F.when(F.col(arm) == side, F.col(y))).alias(f"var_{side}"))])
    na, nb = F.col(f"n_{a}").cast("double"), F.col(f"n_{b}").cast("double")
    dof = na + nb - 2
    pooled = F.try_divide((na - 1) * F.col(f"var_{a}") + (nb - 1) * F.col(f"var_{b}"), dof)
    diff = F.col(f"mean_{a}") - F.col(f"mean_{b}")
    t = F.try_divide(diff, F.sqrt(pooled * (1.0 / na + 1.0 / nb)))
    return per.select(
        *by, F.col(f"n_{a}").alias("n_a"), F.col(f"n_{b}").alias("n_b"),
        F.col(f"mean_{a}").alias("mean_a"), F.col(f"mean_{b}").alias("mean_b"),
        diff.alias("difference"), t.alias("t"), dof.cast("int").alias("df"),
        S.t_two_sided_p(t, dof).alias("p_value"),
        F.try_divide(diff, F.sqrt(pooled)).alias("cohens_d"))


def levene_test(df: DataFrame, by: list[str], group: str, y: str) -> DataFrame:
    """Levene test of equal variances using deviations from group medians
    (the Brown-Forsythe form): a one-way F test on |y − median(group)|.

    Medians are exact and come from the distributed order statistics; the
    median table has one row per group and joins back to the rows."""
    rows = df.where(F.col(y).isNotNull() & F.col(group).isNotNull())
    if not by:
        return levene_test(rows.withColumn("_all", F.lit(1)), ["_all"], group, y).drop("_all")
    medians = exact_quantiles(rows, [*by, group], y, {"_median": 0.5})
    dev = rows.join(medians, [*by, group]).select(*by, group, F.abs(F.col(y) - F.col("_median")).alias("z"))
    per = dev.groupBy(*by, group).agg(F.count("*").alias("n"), F.avg("z").alias("zm"),
                                      F.sum(F.pow(F.col("z"), 2)).alias("zz"))
    # Σ(z − z̄_g)² = Σz² − n·z̄_g², so the within-group sum needs no second pass.
    per = per.withColumn("ssw_g", F.col("zz") - F.col("n") * F.pow(F.col("zm"), 2))
    tot = per.groupBy(*by).agg(F.sum("n").alias("big_n"), F.count("*").alias("k"),
                               (F.sum(F.col("n") * F.col("zm")) / F.sum("n")).alias("gm"),
                               F.sum("ssw_g").alias("ssw"))
    joined = per.join(tot, by).groupBy(*by, "big_n", "k", "ssw").agg(
        F.sum(F.col("n") * F.pow(F.col("zm") - F.col("gm"), 2)).alias("ssb"))
    d1, d2 = (F.col("k") - 1).cast("double"), (F.col("big_n") - F.col("k")).cast("double")
    w = F.try_divide(F.col("ssb") / d1, F.col("ssw") / d2)
    return joined.select(*by, F.col("k").cast("int").alias("groups"), F.col("big_n").alias("n"),
                         w.alias("statistic"), d1.cast("int").alias("df_between"), d2.cast("int").alias("df_within"),
                         S.f_sf(w, d1, d2).alias("p_value"))


def rank_sum_test(df: DataFrame, by: list[str], arm: str, y: str, a: str, b: str) -> DataFrame:
    """Mann-Whitney U test of arm ``a`` against ``b`` per group: normal
    approximation with the tie correction and a 0.5 continuity correction.

    U_a = R_a − n_a(n_a + 1)/2 from the average ranks of the pooled values,
    which come from the distributed running counts (no group is sorted in
    one task); the tie term Σ(t³ − t) comes from the same per-value counts."""
    rows = df.where(F.col(arm).isin(a, b) & F.col(y).isNotNull()).select(*by, arm, y)
    counts = rows.groupBy(*by, y).agg(F.count("*").alias("t"), F.count(F.when(F.col(arm) == a, 1)).alias("t_a"))
    ranked = weight_below(counts, by, y, ["t"])
    avg_rank = F.col("t_below") + (F.col("t") + 1) / 2.0
    per = ranked.groupBy(*by).agg(
        F.sum(F.col("t_a") * avg_rank).alias("r_a"), F.sum("t_a").alias("n_a"),
        (F.sum("t") - F.sum("t_a")).alias("n_b"), F.sum("t").alias("big_n"),
        F.sum(F.pow(F.col("t"), 3) - F.col("t")).alias("tie"))
    na, nb, N = F.col("n_a").cast("double"), F.col("n_b").cast("double"), F.col("big_n").cast("double")
    u = F.col("r_a") - na * (na + 1) / 2.0
    mu = na * nb / 2.0
    sigma = F.sqrt(na * nb / 12.0 * ((N + 1) - F.try_divide(F.col("tie"), N * (N - 1))))
    z = F.try_divide(u - mu - F.signum(u - mu) * 0.5, sigma)
    return per.select(*by, F.col("n_a"), F.col("n_b"), u.alias("u"), z.alias("z"),
                      S.normal_two_sided_p(z).alias("p_value"),
                      F.try_divide(u, na * nb).alias("common_language_effect"))


def goodness_of_fit(df: DataFrame, by: list[str], category: str) -> DataFrame:
    """Chi-square of category counts against equal shares per group (nulls left out)."""
    counts = df.where(F.col(category).isNotNull()).groupBy(*by, category).agg(F.count("*").alias("o"))
    tot = counts.groupBy(*by).agg(F.sum("o").alias("n"), F.count("*").alias("k"),
                                  F.sum(F.pow(F.col("o"), 2)).alias("oo"))
    e = F.col("n") / F.col("k")
    # Σ(o − e)²/e = Σo²/e − n when every expected count is the same e.
    chi = F.col("oo") / e - F.col("n")
    dof = (F.col("k") - 1).cast("double")
    return tot.select(*by, F.col("k").cast("int").alias("categories"), F.col("n"), chi.alias("chi_square"),
                      dof.cast("int").alias("df"),
                      F.when(F.col("k") > 1, S.chi2_sf(chi, dof)).alias("p_value"))


def gram_sums(df: DataFrame, by: list[str], y: str, predictors: list[str]) -> DataFrame:
    """Per group: n and the sums Σx_i·x_j, Σx_i·y, Σy, Σy² over the design
    (1, predictors...), complete cases only.  These p x p sums are all an
    ordinary least-squares fit needs, and they combine map-side."""
    cols = [F.lit(1.0)] + [F.col(c).cast("double") for c in predictors]
    yy = F.col(y).cast("double")
    complete = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [y, *predictors]]))
    sums = [F.sum(cols[i] * cols[j]).alias(f"xx_{i}_{j}") for i in range(len(cols)) for j in range(i, len(cols))]
    sums += [F.sum(cols[i] * yy).alias(f"xy_{i}") for i in range(len(cols))]
    return complete.groupBy(*by).agg(F.count("*").alias("n"), F.sum(yy).alias("sy"), F.sum(yy * yy).alias("yy"), *sums)


def _ols_from_sums(r, p: int, alpha: float):
    import numpy as np
    from yardstick.functions import distributions as D

    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    for i in range(p):
        xty[i] = r[f"xy_{i}"]
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = r[f"xx_{i}_{j}"]
    n = float(r["n"])
    inv = np.linalg.pinv(xtx)
    beta = inv @ xty
    rss = max(float(r["yy"] - 2 * beta @ xty + beta @ xtx @ beta), 0.0)
    tss = float(r["yy"] - r["sy"] ** 2 / n)
    dof = n - p
    sigma2 = rss / dof if dof > 0 else float("nan")
    se = np.sqrt(np.clip(np.diag(inv) * sigma2, 0, None))
    t = np.where(se > 0, beta / np.where(se > 0, se, 1.0), np.nan)
    pv = np.array([D.t_sf_two_sided(float(v), dof) for v in t])
    q = D.t_ppf(1 - alpha / 2, dof)
    llf = -n / 2 * (np.log(2 * np.pi) + np.log(rss / n) + 1) if rss > 0 else float("nan")
    # Variance inflation from the predictors' correlation matrix (centred sums).
    mean = xtx[0, 1:] / n
    cov = xtx[1:, 1:] / n - np.outer(mean, mean)
    sd = np.sqrt(np.clip(np.diag(cov), 0, None))
    with np.errstate(divide="ignore", invalid="ignore"):
        corr = cov / np.outer(sd, sd)
        vif = np.diag(np.linalg.pinv(corr)) if p > 2 else np.ones(p - 1)
    fit = {"n": int(n), "r2": 1 - rss / tss if tss > 0 else float("nan"),
           "adj_r2": 1 - (rss / dof) / (tss / (n - 1)) if tss > 0 and dof > 0 else float("nan"),
           "aic": -2 * llf + 2 * p, "bic": -2 * llf + p * np.log(n)}
    return beta, se, t, pv, q, np.concatenate([[np.nan], vif]), fit


def linear_model(df: DataFrame, by: list[str], y: str, predictors: list[str], alpha: float = 0.05) -> DataFrame:
    """Ordinary least squares of ``y`` on an intercept and ``predictors`` per group:
    coefficient, classical standard error, t, two-sided p, (1 − alpha)
    interval and variance inflation factor per term, with n, R², adjusted
    R², AIC and BIC of the fit on every row.  Rows with a missing value are
    left out.  Only the Gram sums of each group reach the small solve, which
    runs in ``applyInPandas`` on the executors."""
    import pandas as pd

    terms = ["intercept", *predictors]
    gram = gram_sums(df, by, y, predictors)
    p = len(terms)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, r in pdf.iterrows():
            beta, se, t, pv, q, vif, fit = _ols_from_sums(r, p, alpha)
            for k, term in enumerate(terms):
                out.append({**{c: r[c] for c in by}, "term": term, "coefficient": beta[k], "std_error": se[k],
                            "t": t[k], "p_value": pv[k], "ci_low": beta[k] - q * se[k],
                            "ci_high": beta[k] + q * se[k], "vif": vif[k], **fit})
        return pd.DataFrame(out, columns=[*by, "term", "coefficient", "std_error", "t", "p_value", "ci_low",
                                          "ci_high", "vif", "n", "r2", "adj_r2", "aic", "bic"])

    key_schema = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in gram.schema.fields if f.name in by)
    schema = (key_schema + "term string, coefficient double, std_error double, t double, p_value double, "
              "ci_low double, ci_high double, vif double, n bigint, r2 double, adj_r2 double, aic double, bic double")
    keyed = gram if by else gram.withColumn("_all", F.lit(1))
    out = keyed.groupBy(*(by or ["_all"])).applyInPandas(solve, schema)
    return out


def normality_check(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Kolmogorov-Smirnov distance of the standardised values (sample mean and
    deviation) from the standard normal, with the asymptotic p-value, per
    group.  The empirical CDF comes from counts per distinct value and the
    distributed running sums; the normal CDF is evaluated once per distinct
    value in an Arrow-batched UDF.  The p-value is the asymptotic Kolmogorov
    one, which is conservative when the mean and deviation are estimated."""
    rows = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_v"))
    keyed = by or ["_all"]
    if not by:
        rows = rows.withColumn("_all", F.lit(1))
    mom = rows.groupBy(*keyed).agg(F.count("*").alias("n"), F.avg("_v").alias("mean"), F.stddev_samp("_v").alias("std"))
    counts = rows.groupBy(*keyed, "_v").agg(F.count("*").alias("c"))
    below = weight_below(counts, keyed, "_v", ["c"]).join(mom, keyed)
    phi = S.norm_cdf(F.try_divide(F.col("_v") - F.col("mean"), F.col("std")))
    n = F.col("n").cast("double")
    gap = F.greatest((F.col("c_below") + F.col("c")) / n - phi, phi - F.col("c_below") / n)
    d = below.groupBy(*keyed).agg(F.max(gap).alias("ks_distance"))
    out = mom.join(d, keyed).withColumn(
        "p_value", S.kolmogorov_sf(F.col("ks_distance") * F.sqrt(F.col("n").cast("double"))))
    return out.drop("_all") if not by else out


def median_split(df: DataFrame, group: list[str], value: str, period: str | None = None) -> DataFrame:
    """Label each row ``High`` when its value is at or above its group's exact
    median and ``Low`` otherwise (null values stay unlabelled), and count the
    labels per group (and ``period`` when given)."""
    medians = exact_quantiles(df, group, value, {"_median": 0.5})
    labelled = df.join(medians, group, "left").withColumn(
        "level", F.when(F.col(value).isNull(), F.lit(None)).when(F.col(value) >= F.col("_median"), "High")
        .otherwise("Low"))
    keys = [*group, *([period] if period else []), "level"]
    return labelled.where(F.col("level").isNotNull()).groupBy(*keys).agg(
        F.count("*").alias("rows"), F.first("_median").alias("median"))


def _gram_matrix(row, p: int):
    import numpy as np

    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    for i in range(p):
        xty[i] = row[f"xy_{i}"]
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"]
    return xtx, xty


def stepwise_select(df: DataFrame, y: str, candidates: list[str]) -> DataFrame:
    """Forward-backward selection of predictors by AIC for an OLS of ``y``.

    One pass over the rows gathers the Gram sums of all candidates (complete
    cases on every candidate); every candidate model is then an exact solve
    on a sub-matrix of those sums, so the search never rescans the data.
    Returns one row per step: the term added or dropped and the model's AIC."""
    import numpy as np

    p = len(candidates) + 1
    row = gram_sums(df, [], y, candidates).first()
    if row is None or row["n"] == 0:
        return df.sparkSession.createDataFrame([], "step int, action string, term string, aic double, terms string")
    xtx, xty = _gram_matrix(row, p)
    n, yy = float(row["n"]), float(row["yy"])

    def aic(cols):
        idx = [0] + [candidates.index(c) + 1 for c in cols]
        a, b = xtx[np.ix_(idx, idx)], xty[idx]
        beta = np.linalg.pinv(a) @ b
        rss = max(yy - 2 * beta @ b + beta @ a @ beta, 1e-300)
        return n * (np.log(2 * np.pi) + np.log(rss / n) + 1) + 2 * len(idx)

    chosen: list[str] = []
    current = aic(chosen)
    steps = [(0, "start", None, float(current), "")]
    while True:
        moves = [("add", c, aic(chosen + [c])) for c in candidates if c not in chosen]
        moves += [("drop", c, aic([x for x in chosen if x != c])) for c in chosen]
        if not moves:
            break
        action, term, value = min(moves, key=lambda m: (m[2], m[1]))
        if value >= current - 1e-9:
            break
        chosen = chosen + [term] if action == "add" else [x for x in chosen if x != term]
        current = value
        steps.append((len(steps), action, term, float(value), ", ".join(chosen)))
    return df.sparkSession.createDataFrame(steps, "step int, action string, term string, aic double, terms string")


def regression_diagnostics(df: DataFrame, key: str, y: str, predictors: list[str]) -> tuple[DataFrame, DataFrame]:
    """Row diagnostics of an OLS of ``y`` on an intercept and ``predictors``
    (complete cases): leverage h = x'(X'X)⁻¹x, studentised residual and
    Cook's distance per row, and a one-row summary with the Breusch-Pagan
    test (n·R² of the squared residuals on the predictors), the largest
    leverage and the rows whose Cook's distance exceeds 4/n.

    The fit and the inverse Gram matrix come from one aggregate; they are
    applied to the rows as literal coefficients, so the per-row work is a
    projection that runs where the rows are."""
    import numpy as np

    p = len(predictors) + 1
    row = gram_sums(df, [], y, predictors).first()
    xtx, xty = _gram_matrix(row, p)
    n = float(row["n"])
    inv = np.linalg.pinv(xtx)
    beta = inv @ xty
    rss = max(float(row["yy"] - 2 * beta @ xty + beta @ xtx @ beta), 0.0)
    s2 = rss / (n - p)
    x = [F.lit(1.0)] + [F.col(c).cast("double") for c in predictors]
    complete = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [y, *predictors]]))
    fitted = reduce(lambda a, b: a + b, [x[i] * float(beta[i]) for i in range(p)])
    lev = reduce(lambda a, b: a + b, [x[i] * x[j] * float(inv[i, j] * (1 if i == j else 2))
                                      for i in range(p) for j in range(i, p)])
    rows = complete.select(key, *predictors, (F.col(y) - fitted).alias("residual"), lev.alias("leverage"))
    rows = rows.withColumn("studentised_residual",
                           F.col("residual") / F.sqrt(F.lit(s2) * (1 - F.col("leverage"))))
    rows = rows.withColumn("cooks_distance", F.pow(F.col("residual"), 2) / (p * s2)
                           * F.col("leverage") / F.pow(1 - F.col("leverage"), 2))
    # Breusch-Pagan: R² of e² on the same predictors, from a second aggregate.
    bp = linear_model(rows.withColumn("_e2", F.col("residual") * F.col("residual")), [], "_e2", predictors)
    bp_r2 = bp.select(F.first("r2").alias("bp_r2"))
    summary = rows.agg(F.count("*").alias("n"), F.max("leverage").alias("max_leverage"),
                       F.count_if(F.col("cooks_distance") > 4.0 / n).alias("influential_rows"))
    summary = summary.withColumn("_k", F.lit(1)).join(bp_r2.withColumn("_k", F.lit(1)), "_k").drop("_k")
    lm = F.col("n") * F.col("bp_r2")
    summary = summary.select("n", lm.alias("breusch_pagan"), F.lit(p - 1).alias("df"),
                             S.chi2_sf(lm, F.lit(float(p - 1))).alias("p_value"), "max_leverage", "influential_rows",
                             F.lit(float(np.sqrt(s2))).alias("residual_std"))
    return rows.drop("_e2"), summary


def tukey_hsd(df: DataFrame, group: str, y: str, alpha: float = 0.05) -> DataFrame:
    """Tukey's honestly significant difference for every pair of groups: mean
    difference (a − b), its standard error sqrt(MSE/2 · (1/n_a + 1/n_b)) from
    the pooled within-group variance, the studentised range statistic, the
    family-wise p-value and the (1 − alpha) simultaneous interval.  Groups are
    reduced to (n, mean, variance) first; the pair table has one row per pair
    of groups, and the range distribution is evaluated on those rows only."""
    per = df.where(F.col(y).isNotNull() & F.col(group).isNotNull()).groupBy(group).agg(
        F.count("*").alias("n"), F.avg(y).alias("m"), F.var_samp(y).alias("v"))
    tot = per.agg(F.sum("n").alias("big_n"), F.count("*").alias("k"),
                  F.sum(F.coalesce((F.col("n") - 1) * F.col("v"), F.lit(0.0))).alias("ssw")).withColumn("_j", F.lit(1))
    a = per.select(F.col(group).alias("group_a"), F.col("n").alias("na"), F.col("m").alias("ma")).withColumn("_j", F.lit(1))
    b = per.select(F.col(group).alias("group_b"), F.col("n").alias("nb"), F.col("m").alias("mb"))
    pairs = a.join(b, F.col("group_a") < F.col("group_b")).join(tot, "_j")
    dof = (F.col("big_n") - F.col("k")).cast("double")
    mse = F.col("ssw") / dof
    se = F.sqrt(mse / 2.0 * (1.0 / F.col("na") + 1.0 / F.col("nb")))
    diff = F.col("ma") - F.col("mb")
    q = F.abs(diff) / se
    k = F.col("k").cast("double")
    crit = S.tukey_ppf(F.lit(1.0 - alpha), k, dof)
    return pairs.select("group_a", "group_b", diff.alias("difference"), se.alias("std_error"), q.alias("q"),
                        S.tukey_sf(q, k, dof).alias("p_value"), (diff - crit * se).alias("ci_low"),
                        (diff + crit * se).alias("ci_high"))


def qq_points(df: DataFrame, by: list[str], value: str, points: int = 99) -> DataFrame:
    """Normal Q-Q points per group: at p = 1/(points+1) .. points/(points+1), the
    exact sample quantile of the standardised values (sample mean and
    deviation) against the standard normal quantile.  Each distinct value knows
    which positions it fills, so only the points themselves are gathered."""
    from statistics import NormalDist

    rows = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_v"))
    keyed = by or ["_all"]
    if not by:
        rows = rows.withColumn("_all", F.lit(1))
    mom = rows.groupBy(*keyed).agg(F.count("*").alias("_n"), F.avg("_v").alias("_m"), F.stddev_samp("_v").alias("_s"))
    counts = rows.groupBy(*keyed, "_v").agg(F.count("*").alias("c"))
    filled = weight_below(counts, keyed, "_v", ["c"]).join(mom, keyed)

    def place(i):
        return i / F.lit(float(points + 1)) * (F.col("_n") - 1)

    def holds(position):
        return (position >= F.col("c_below")) & (position < F.col("c_below") + F.col("c"))

    asked = F.filter(F.sequence(F.lit(1), F.lit(points)), lambda i: holds(F.floor(place(i))) | holds(F.ceil(place(i))))
    ends = filled.select("*", F.explode(asked).alias("_i"))
    ends = ends.groupBy(*keyed, "_i").agg(F.min("_v").alias("_low"), F.max("_v").alias("_high"),
                                          *[F.first(c).alias(c) for c in ("_n", "_m", "_s")])
    at = place(F.col("_i"))
    quantile = F.col("_low") + (F.col("_high") - F.col("_low")) * (at - F.floor(at))
    normal = F.array(*[F.lit(NormalDist().inv_cdf(i / (points + 1))) for i in range(1, points + 1)])
    out = ends.select(*keyed, (F.col("_i") / F.lit(float(points + 1))).alias("p"),
                      F.try_divide(quantile - F.col("_m"), F.col("_s")).alias("sample_quantile"),
                      F.element_at(normal, F.col("_i")).alias("normal_quantile"))
    return out.drop("_all") if not by else out


def histogram(df: DataFrame, by: list[str], x: str, bins: int = 10, y: str | None = None,
              y_bins: int = 10) -> DataFrame:
    """Counts in equal-width bins of ``x`` (and of ``y`` for a two-way table) over
    each group's range, the last bin closed; with their bin edges.  Nulls are
    left out.  The ranges are one aggregate joined back per group."""
    cols = [x] + ([y] if y else [])
    rows = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    keyed = by or ["_all"]
    if not by:
        rows = rows.withColumn("_all", F.lit(1))
    span = rows.groupBy(*keyed).agg(*[agg for c in cols for agg in (F.min(c).alias(f"_lo_{c}"),
                                                                     F.max(c).alias(f"_hi_{c}"))])
    j = rows.join(span if by else F.broadcast(span), keyed)  # one row without groups
    out_cols = []
    for c, n, tag in [(x, bins, "x")] + ([(y, y_bins, "y")] if y else []):
        lo, hi = F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
        w = (hi - lo) / n
        idx = F.when(hi > lo, F.least(F.floor((F.col(c) - lo) / w), F.lit(n - 1))).otherwise(F.lit(0)).cast("int")
        j = j.withColumn(f"{tag}_bin", idx).withColumn(f"{tag}_low", lo + F.col(f"{tag}_bin") * w).withColumn(
            f"{tag}_high", F.when(hi > lo, lo + (F.col(f"{tag}_bin") + 1) * w).otherwise(hi))
        out_cols += [f"{tag}_bin", f"{tag}_low", f"{tag}_high"]
    out = j.groupBy(*keyed, *out_cols).agg(F.count("*").alias("count"))
    return out.drop("_all") if not by else out
