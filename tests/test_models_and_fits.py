"""Least squares with errors and variance inflation, the normality check,
principal components and ego networks against direct NumPy computations."""

import math

import numpy as np
import pandas as pd
from yardstick.operators.statistics import linear_model, normality_check


def test_linear_model_matches_numpy(spark):
    rng = np.random.default_rng(4)
    n = 300
    x1, x2 = rng.normal(size=n), rng.normal(size=n)
    x2 = 0.6 * x1 + 0.8 * x2                   # correlated predictors, so VIF > 1
    y = 1.5 + 2 * x1 - 0.5 * x2 + rng.normal(size=n)
    rows = [(float(a), float(b), float(c)) for a, b, c in zip(x1, x2, y)] + [(None, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "x1 double, x2 double, y double")
    got = linear_model(df, [], "y", ["x1", "x2"]).toPandas().set_index("term")
    X = np.column_stack([np.ones(n), x1, x2])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    sigma2 = resid @ resid / (n - 3)
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * sigma2)
    assert np.allclose(got.loc[["intercept", "x1", "x2"], "coefficient"], beta, rtol=1e-8)
    assert np.allclose(got.loc[["intercept", "x1", "x2"], "std_error"], se, rtol=1e-6)
    r = np.corrcoef(x1, x2)[0, 1]
    assert math.isclose(got.loc["x1", "vif"], 1 / (1 - r * r), rel_tol=1e-6)
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    assert math.isclose(got.loc["x1", "r2"], r2, rel_tol=1e-9)
    llf = -n / 2 * (np.log(2 * np.pi) + np.log(resid @ resid / n) + 1)
    assert math.isclose(got.loc["x1", "aic"], -2 * llf + 6, rel_tol=1e-9)
    assert got.loc["x1", "n"] == n and got.loc["x1", "p_value"] < 1e-10


def test_normality_check_ks_distance(spark):
    rng = np.random.default_rng(9)
    vals = {"normal": rng.normal(5, 2, 400).round(2), "skewed": rng.exponential(1, 300).round(2)}
    rows = [(k, float(v)) for k, arr in vals.items() for v in arr] + [("normal", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = normality_check(df, ["g"], "v").toPandas().set_index("g")
    for k, arr in vals.items():
        z = np.sort((arr - arr.mean()) / arr.std(ddof=1))
        cdf = np.array([0.5 * math.erfc(-v / math.sqrt(2)) for v in z])
        uniq, idx = np.unique(z, return_index=True)
        n = len(z)
        hi = np.searchsorted(z, z, side="right") / n
        lo = np.searchsorted(z, z, side="left") / n
        d = max(np.max(hi - cdf), np.max(cdf - lo))
        assert math.isclose(got.loc[k, "ks_distance"], d, rel_tol=1e-9)
    assert got.loc["skewed", "p_value"] < got.loc["normal", "p_value"]


def _regression_rows(seed=12, n=200):
    rng = np.random.default_rng(seed)
    a, b, c = rng.normal(size=n), rng.normal(size=n), rng.normal(size=n)
    y = 1 + 3 * a + 0.8 * b + rng.normal(0, 1 + 0.8 * np.abs(a), n)   # variance grows with |a|
    return a, b, c, y


def test_stepwise_selection_by_aic(spark):
    from yardstick.operators.statistics import stepwise_select

    a, b, c, y = _regression_rows()
    df = spark.createDataFrame([(float(p), float(q), float(r), float(s)) for p, q, r, s in zip(a, b, c, y)],
                               "a double, b double, c double, y double")
    got = stepwise_select(df, "y", ["a", "b", "c"]).toPandas()
    cols = {"a": a, "b": b, "c": c}
    n = len(y)

    def aic(terms):
        X = np.column_stack([np.ones(n)] + [cols[t] for t in terms])
        resid = y - X @ np.linalg.lstsq(X, y, rcond=None)[0]
        return n * (np.log(2 * np.pi) + np.log(resid @ resid / n) + 1) + 2 * X.shape[1]

    chosen, current, path = [], aic([]), []
    while True:
        moves = [("add", t, aic(chosen + [t])) for t in cols if t not in chosen]
        moves += [("drop", t, aic([x for x in chosen if x != t])) for t in chosen]
        action, term, value = min(moves, key=lambda m: (m[2], m[1]))
        if value >= current - 1e-9:
            break
        chosen = chosen + [term] if action == "add" else [x for x in chosen if x != term]
        current = value
        path.append((action, term, value))
    assert [(r.action, r.term) for r in got.itertuples()][1:] == [(p[0], p[1]) for p in path]
    assert np.allclose(got.aic.to_numpy()[1:], [p[2] for p in path], rtol=1e-9)


def test_regression_diagnostics_match_hat_matrix(spark):
    from yardstick.operators.statistics import regression_diagnostics

    a, b, _, y = _regression_rows()
    n = len(y)
    df = spark.createDataFrame([(i, float(p), float(q), float(s)) for i, (p, q, s) in enumerate(zip(a, b, y))],
                               "id long, a double, b double, y double")
    rows, summary = regression_diagnostics(df, "id", "y", ["a", "b"])
    got = rows.toPandas().sort_values("id")
    X = np.column_stack([np.ones(n), a, b])
    H = X @ np.linalg.inv(X.T @ X) @ X.T
    h = np.diag(H)
    e = y - H @ y
    s2 = e @ e / (n - 3)
    cook = e ** 2 / (3 * s2) * h / (1 - h) ** 2
    assert np.allclose(got.leverage, h, rtol=1e-8)
    assert np.allclose(got.cooks_distance, cook, rtol=1e-6)
    e2 = e ** 2
    fit = X @ np.linalg.lstsq(X, e2, rcond=None)[0]
    r2 = 1 - ((e2 - fit) ** 2).sum() / ((e2 - e2.mean()) ** 2).sum()
    s = summary.first()
    assert math.isclose(s.breusch_pagan, n * r2, rel_tol=1e-6)
    assert s.influential_rows == int((cook > 4 / n).sum())
    assert math.isclose(s.p_value, math.exp(-s.breusch_pagan / 2), rel_tol=1e-6)   # chi-square, 2 df


def test_qq_points_match_numpy_quantiles(spark):
    from statistics import NormalDist

    from yardstick.operators.statistics import qq_points

    rng = np.random.default_rng(13)
    vals = rng.exponential(2.0, 300).round(1)
    df = spark.createDataFrame([("g", float(v)) for v in vals] + [("g", None)], "k string, v double")
    got = qq_points(df, ["k"], "v", 9).toPandas().sort_values("p")
    z = (vals - vals.mean()) / vals.std(ddof=1)
    ps = np.arange(1, 10) / 10
    assert np.allclose(got.p, ps)
    assert np.allclose(got.sample_quantile, np.quantile(z, ps), atol=1e-9)
    assert np.allclose(got.normal_quantile, [NormalDist().inv_cdf(p) for p in ps])
