"""Lorenz, Theil, volatility, two-sample and variance tests, z-scores and streaks,
each checked against a direct NumPy/pandas computation on small rows that
include nulls, zeros, ties and a dominant group."""

import math

import numpy as np
import pandas as pd
import pytest

from yardstick.operators import concentration as C
from yardstick.operators import statistics as ST
from yardstick.operators import timeseries as TS

GROUPS = ["a"] * 40 + ["b"] * 7 + ["c"]


def _values(seed=3):
    rng = np.random.default_rng(seed)
    vals = [float(v) for v in np.round(rng.lognormal(2, 1, len(GROUPS)), 1)]
    vals[2] = vals[3]          # a tie
    vals[5] = 0.0              # zero, left out where only positive values count
    vals[7] = None             # null
    return vals


def test_lorenz_curve_matches_interpolated_cumulative_shares(spark):
    vals = _values()
    df = spark.createDataFrame(list(zip(GROUPS, vals)), "g string, v double")
    got = C.lorenz_curve(df, ["g"], "v", 20).toPandas()
    for g in set(GROUPS):
        x = np.sort([v for gg, v in zip(GROUPS, vals) if gg == g and v is not None and v > 0])
        cum = np.concatenate([[0.0], np.cumsum(x)]) / x.sum()
        pos = np.linspace(0, 1, len(x) + 1)
        sub = got[got.g == g].sort_values("population_share")
        assert len(sub) == 21
        want = np.interp(sub.population_share.to_numpy(), pos, cum)
        assert np.allclose(sub.value_share.to_numpy(), want, atol=1e-9)


def test_theil_and_decomposition(spark):
    vals = _values()
    df = spark.createDataFrame(list(zip(GROUPS, vals)), "g string, v double")
    got = C.theil(df, [], "v", "g").toPandas().iloc[0]
    pdf = pd.DataFrame({"g": GROUPS, "v": vals}).dropna()
    pdf = pdf[pdf.v > 0]

    def t(x):
        r = x / x.mean()
        return float(np.mean(r * np.log(r)))

    assert math.isclose(got.theil, t(pdf.v.to_numpy()), rel_tol=1e-9)
    per = pdf.groupby("g").v
    assert math.isclose(got.within, float(per.apply(lambda s: t(s.to_numpy())).mean()), rel_tol=1e-9, abs_tol=1e-12)
    mu = pdf.v.mean()
    share = per.sum() / pdf.v.sum()
    assert math.isclose(got["between"], float((share * np.log(per.mean() / mu)).sum()), rel_tol=1e-9)
    weighted_within = float((share * per.apply(lambda s: t(s.to_numpy()))).sum())
    assert math.isclose(weighted_within + got["between"], got.theil, rel_tol=1e-9)


def test_volatility_ranks_by_coefficient_of_variation(spark):
    vals = _values()
    df = spark.createDataFrame(list(zip(GROUPS, vals)), "g string, v double")
    got = C.volatility(df, [], "g", "v").toPandas().set_index("g")
    pdf = pd.DataFrame({"g": GROUPS, "v": vals})
    cv = pdf.groupby("g").v.std() / pdf.groupby("g").v.mean()
    for g in ["a", "b"]:
        assert math.isclose(got.loc[g, "cv"], cv[g], rel_tol=1e-9)
    assert got.loc["c", "cv"] is None or np.isnan(got.loc["c", "cv"])
    assert list(got.sort_values("rank").index[:2]) == list(cv.dropna().sort_values(ascending=False).index)


def _two_arms(seed=5):
    rng = np.random.default_rng(seed)
    rows = []
    for grp, n in (("big", 300), ("small", 12)):
        for i in range(n):
            arm = "t" if i % 3 else "c"
            y = float(np.round(rng.normal(10 + (arm == "t"), 3), 0))   # rounded, so ties are common
            rows.append((grp, arm, None if i == 4 else y))
    rows.append(("big", "other", 99.0))    # an arm that is neither side
    return rows


def test_pooled_t_and_cohens_d(spark):
    rows = _two_arms()
    df = spark.createDataFrame(rows, "grp string, arm string, y double")
    got = ST.pooled_t_test(df, ["grp"], "arm", "y", "t", "c").toPandas().set_index("grp")
    pdf = pd.DataFrame(rows, columns=["grp", "arm", "y"]).dropna()
    for grp, sub in pdf.groupby("grp"):
        a, b = sub[sub.arm == "t"].y.to_numpy(), sub[sub.arm == "c"].y.to_numpy()
        sp2 = ((len(a) - 1) * a.var(ddof=1) + (len(b) - 1) * b.var(ddof=1)) / (len(a) + len(b) - 2)
        t = (a.mean() - b.mean()) / math.sqrt(sp2 * (1 / len(a) + 1 / len(b)))
        assert math.isclose(got.loc[grp, "t"], t, rel_tol=1e-9)
        assert math.isclose(got.loc[grp, "cohens_d"], (a.mean() - b.mean()) / math.sqrt(sp2), rel_tol=1e-9)
        assert 0 <= got.loc[grp, "p_value"] <= 1


def test_rank_sum_matches_direct_mann_whitney(spark):
    rows = _two_arms()
    df = spark.createDataFrame(rows, "grp string, arm string, y double")
    got = ST.rank_sum_test(df, ["grp"], "arm", "y", "t", "c").toPandas().set_index("grp")
    pdf = pd.DataFrame(rows, columns=["grp", "arm", "y"]).dropna()
    pdf = pdf[pdf.arm.isin(["t", "c"])]
    for grp, sub in pdf.groupby("grp"):
        r = sub.y.rank(method="average")
        na, nb = int((sub.arm == "t").sum()), int((sub.arm == "c").sum())
        u = r[sub.arm == "t"].sum() - na * (na + 1) / 2
        n = na + nb
        ties = sub.y.value_counts().to_numpy()
        sigma = math.sqrt(na * nb / 12 * ((n + 1) - (ties ** 3 - ties).sum() / (n * (n - 1))))
        mu = na * nb / 2
        z = (u - mu - math.copysign(0.5, u - mu)) / sigma
        assert math.isclose(got.loc[grp, "u"], u, rel_tol=1e-12)
        assert math.isclose(got.loc[grp, "z"], z, rel_tol=1e-9)
        p = math.erfc(abs(z) / math.sqrt(2))
        assert math.isclose(got.loc[grp, "p_value"], p, rel_tol=1e-6)


def test_levene_median_centred(spark):
    rows = _two_arms()
    df = spark.createDataFrame(rows, "grp string, arm string, y double")
    got = ST.levene_test(df, ["grp"], "arm", "y").toPandas().set_index("grp")
    pdf = pd.DataFrame(rows, columns=["grp", "arm", "y"]).dropna()
    for grp, sub in pdf.groupby("grp"):
        z = (sub.y - sub.groupby("arm").y.transform("median")).abs()
        k, n = sub.arm.nunique(), len(sub)
        zm = z.groupby(sub.arm).mean()
        cnt = z.groupby(sub.arm).size()
        ssb = (cnt * (zm - z.mean()) ** 2).sum()
        ssw = ((z - z.groupby(sub.arm).transform("mean")) ** 2).sum()
        w = (ssb / (k - 1)) / (ssw / (n - k))
        assert math.isclose(got.loc[grp, "statistic"], w, rel_tol=1e-9)
        assert got.loc[grp, "df_between"] == k - 1 and got.loc[grp, "df_within"] == n - k


def test_goodness_of_fit_equal_shares(spark):
    cats = ["x"] * 30 + ["y"] * 10 + ["z"] * 5 + [None] * 3
    df = spark.createDataFrame([(c,) for c in cats], "c string")
    got = ST.goodness_of_fit(df, [], "c").toPandas().iloc[0]
    o = np.array([30, 10, 5])
    e = o.sum() / 3
    assert math.isclose(got.chi_square, float(((o - e) ** 2 / e).sum()), rel_tol=1e-12)
    assert got.df == 2 and math.isclose(got.p_value, math.exp(-got.chi_square / 2), rel_tol=1e-6)


def test_expanding_zscore_uses_only_earlier_rows(spark):
    rng = np.random.default_rng(1)
    rows = [("s1", i, float(rng.normal())) for i in range(50)] + [("s2", i, float(i % 3)) for i in range(7)]
    rows.append(("s2", 99, None))
    df = spark.createDataFrame(rows, "s string, t int, v double")
    got = TS.expanding_zscore(df, ["s"], "t", "v").toPandas().sort_values(["s", "t"])
    pdf = pd.DataFrame(rows, columns=["s", "t", "v"]).dropna().sort_values(["s", "t"])
    prior_mean = pdf.groupby("s").v.transform(lambda x: x.expanding().mean().shift())
    prior_std = pdf.groupby("s").v.transform(lambda x: x.expanding().std(ddof=0).shift())
    want = ((pdf.v - prior_mean) / prior_std).where(prior_std > 1e-12)
    assert len(got) == len(pdf)
    assert np.allclose(got.zscore.to_numpy(dtype=float), want.to_numpy(dtype=float), equal_nan=True, atol=1e-9)


def _runs(labels):
    out = []
    for lab in labels:
        if out and out[-1][0] == lab:
            out[-1][1] += 1
        else:
            out.append([lab, 1])
    return out


def test_streaks_transitions_and_geometric_fit(spark):
    rng = np.random.default_rng(7)
    series = {"d1": list(rng.choice(["ok", "error"], 200, p=[0.8, 0.2])), "d2": ["ok"] * 5, "d3": ["error", "ok"]}
    rows = [(k, i, lab) for k, labs in series.items() for i, lab in enumerate(labs)]
    rows.append(("d1", 1000, None))          # null label, left out
    df = spark.createDataFrame(rows, "d string, t int, lab string")
    runs = TS.streaks(df, ["d"], ["t"], "lab").cache()
    got = runs.toPandas().sort_values(["d", "streak_index"])
    want = [(k, i, lab, n) for k, labs in series.items() for i, (lab, n) in enumerate(_runs(labs))]
    assert [tuple(r) for r in got[["d", "streak_index", "lab", "length"]].itertuples(index=False)] == \
        sorted(want, key=lambda r: (r[0], r[1]))

    trans = TS.streak_transitions(runs, ["d"], [], "lab").toPandas()
    pairs = [(a[0], a[1], b[1]) for labs in series.values() for a, b in zip(_runs(labs), _runs(labs)[1:])]
    assert trans.pairs.sum() == len(pairs)

    fit = TS.streak_geometric_fit(runs, [], "lab").toPandas().set_index("lab")
    for lab in ("ok", "error"):
        lengths = np.array([n for _, _, la, n in want if la == lab])
        distinct = np.unique(lengths)
        best, best_ll = None, -np.inf
        for p in np.round(np.arange(1, 100) / 100, 6):
            logf = np.log(p) + (lengths - 1) * np.log(1 - p)
            ll = logf.sum() - len(lengths) * np.log((p * (1 - p) ** (distinct - 1)).sum())
            if ll > best_ll + 1e-12:
                best, best_ll = p, ll
        assert math.isclose(fit.loc[lab, "p_hat"], best, abs_tol=1e-9)
        assert math.isclose(fit.loc[lab, "log_likelihood"], best_ll, rel_tol=1e-9)


@pytest.mark.parametrize("alpha", [0.0, 0.5])
def test_adstock_matches_truncated_recursion(spark, alpha):
    from yardstick.operators.mediamix import adstock

    x = [0.0, 10.0, 0.0, 0.0, 5.0] + [0.0] * 12
    df = spark.createDataFrame([("m", i, v) for i, v in enumerate(x)], "k string, t int, x double")
    got = adstock(df, ["k"], "t", "x", alpha, 8).orderBy("t").toPandas().x_adstock.to_numpy()
    want = [sum(alpha ** j * x[t - j] for j in range(0, 9) if t - j >= 0) for t in range(len(x))]
    assert np.allclose(got, want)


def test_media_mix_fit_and_contributions(spark):
    from yardstick.operators.mediamix import channel_contributions, fit_media_mix

    rng = np.random.default_rng(11)
    n = 400
    x1, x2, c = rng.uniform(0, 1, n), rng.uniform(0, 1, n), rng.normal(size=n)
    y_pos = 5 + 2 * x1 + 3 * x2 + 0.5 * c + rng.normal(0, 0.1, n)
    y_neg = 5 - 2 * x1 + 3 * x2 + 0.5 * c + rng.normal(0, 0.1, n)
    rows = [("pos", float(a), float(b), float(d), float(y)) for a, b, d, y in zip(x1, x2, c, y_pos)] + \
           [("neg", float(a), float(b), float(d), float(y)) for a, b, d, y in zip(x1, x2, c, y_neg)]
    df = spark.createDataFrame(rows, "m string, x1 double, x2 double, c double, y double")
    coefs = fit_media_mix(df, ["m"], "y", ["x1", "x2"], ["c"]).toPandas()
    pos = coefs[coefs.m == "pos"].set_index("term").coefficient
    design = np.column_stack([np.ones(n), c, x1, x2])
    ols = np.linalg.lstsq(design, y_pos, rcond=None)[0]
    assert np.allclose(pos[["intercept", "c", "x1", "x2"]].to_numpy(), ols, atol=1e-6)
    neg = coefs[coefs.m == "neg"].set_index("term").coefficient
    assert neg["x1"] == 0.0 and neg["x2"] > 0
    contrib = channel_contributions(df.withColumn("s1", df.x1 * 100).withColumn("s2", df.x2 * 100),
                                    spark.createDataFrame(coefs), ["m"], "y",
                                    {"x1": "x1", "x2": "x2"}, {"x1": "s1", "x2": "s2"}).toPandas()
    for m, sub in contrib.groupby("m"):
        assert math.isclose(sub.contribution.sum(), sum(r[4] for r in rows if r[0] == m), rel_tol=1e-9)
