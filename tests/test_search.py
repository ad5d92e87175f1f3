import numpy as np
import pytest
from conftest import assert_same, duck
from yardstick.plans import search


@pytest.fixture(scope="module")
def tel(medium):
    con = duck(medium)
    return con.execute("SELECT DISTINCT ON (query_id) * FROM search_telemetry").fetchdf()


def _welch(a, b):
    n1, n0 = len(a), len(b)
    v1, v0 = a.var(ddof=1), b.var(ddof=1)
    se = np.sqrt(v1 / n1 + v0 / n0)
    d = a.mean() - b.mean()
    df = (v1 / n1 + v0 / n0) ** 2 / ((v1 / n1) ** 2 / (n1 - 1) + (v0 / n0) ** 2 / (n0 - 1))
    return d, d / se, df, se


def test_regression_matches_lstsq(spark, medium, tel):
    for r in search.regression_adjusted_effect(spark, medium).collect():
        sub = tel[(tel.experiment_id == r.experiment_id) & tel.dwell_time_seconds.notna()
                  & tel.pre_experiment_engagement.notna()]
        X = np.column_stack([np.ones(len(sub)), sub.treatment, sub.pre_experiment_engagement])
        y = sub.dwell_time_seconds.to_numpy()
        beta, *_ = np.linalg.lstsq(X, y, rcond=None)
        resid = y - X @ beta
        s2 = resid @ resid / (len(y) - 3)
        se = np.sqrt(s2 * np.linalg.inv(X.T @ X)[1, 1])
        assert r.n == len(y)
        assert np.isclose(r.coef, beta[1]) and np.isclose(r.se, se)


def test_stratified_matches_numpy(spark, medium, tel):
    for r in search.stratified_effect(spark, medium).collect():
        sub = tel[(tel.experiment_id == r.experiment_id) & tel.dwell_time_seconds.notna()]
        N = len(sub)
        eff, var, used = 0.0, 0.0, 0
        for _, g in sub.groupby(sub.user_segment.fillna("<null>")):
            a = g[g.treatment == 1].dwell_time_seconds
            b = g[g.treatment == 0].dwell_time_seconds
            if len(a) < 2 or len(b) < 2:
                continue
            w = len(g) / N
            used += 1
            eff += w * (a.mean() - b.mean())
            var += w * w * (a.var(ddof=1) / len(a) + b.var(ddof=1) / len(b))
        assert r.strata_used == used
        assert np.isclose(r.effect, eff) and np.isclose(r.se, np.sqrt(var))


def test_early_stopping_bias_matches_sql(spark, medium):
    assert_same(search.early_stopping_bias(spark, medium), search.EARLY_STOPPING_BIAS_SQL, medium)


def test_variance_by_week_matches_sql(spark, medium):
    assert_same(search.variance_by_week(spark, medium), search.VARIANCE_BY_WEEK_SQL, medium)


def test_novelty_recovers_planted_decay(spark):
    import pandas as pd
    from yardstick.operators.experiments import novelty_decay
    rng = np.random.default_rng(3)
    rows = []
    for w in range(1, 9):
        lift = 0.1 + np.exp(-0.5 * (w - 1))
        for arm in (0, 1):
            y = rng.normal(10 + arm * lift, 0.1, 400)
            rows += [("E", w, arm, float(v)) for v in y]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["e", "w", "arm", "y"]))
    r = novelty_decay(df, ["e"], "w", "arm", "y").collect()[0]
    assert r.novelty and r.b > 0.5 and abs(r.lasting_effect - 0.1) < 0.05
    flat = df.withColumn("y", df.y + 0.0)
    rows = [("F", w, arm, float(v)) for w in range(1, 9) for arm in (0, 1)
            for v in rng.normal(10 + arm * 0.5, 0.1, 400)]
    r2 = novelty_decay(spark.createDataFrame(pd.DataFrame(rows, columns=["e", "w", "arm", "y"])),
                       ["e"], "w", "arm", "y").collect()[0]
    assert not r2.novelty


def test_aa_false_positive_rate_is_calibrated(spark, medium):
    rows = search.aa_calibration(spark, medium).collect()
    assert rows and all(0.01 <= r.false_positive_rate <= 0.10 for r in rows)


def test_composite_weights_sum_to_one(spark, medium):
    rows = search.composite_metric_weights(spark, medium).collect()
    assert len(rows) == 4 and np.isclose(sum(r.weight for r in rows), 1.0)
