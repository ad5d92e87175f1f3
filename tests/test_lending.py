import os

import numpy as np
import pytest
from conftest import assert_same, duck
from yardstick.plans import lending as L

SQL = [
    (L.clean_loan_book, L.CLEAN_LOAN_BOOK_SQL),
    (L.macro_indicators_monthly, L.MACRO_INDICATORS_MONTHLY_SQL),
    (L.loan_features_point_in_time, L.LOAN_FEATURES_POINT_IN_TIME_SQL),
    (L.clean_job_titles, L.CLEAN_JOB_TITLES_SQL),
    (L.loan_missing_profile, L.LOAN_MISSING_PROFILE_SQL),
    (L.loan_describe_by_grade, L.LOAN_DESCRIBE_BY_GRADE_SQL),
    (L.income_outliers, L.INCOME_OUTLIERS_SQL),
    (L.loan_correlations, L.LOAN_CORRELATIONS_SQL),
    (L.unemployment_change_point, L.UNEMPLOYMENT_CHANGE_POINT_SQL),
]


@pytest.mark.parametrize("job,sql", SQL, ids=[j.__name__ for j, _ in SQL])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, base), sql, base)


@pytest.fixture(scope="module")
def loans(medium):
    return duck(medium).execute(L.CLEAN_LOAN_BOOK_SQL).fetchdf()


def _chi_square(table):
    table = np.asarray(table, dtype=float)
    exp = np.outer(table.sum(1), table.sum(0)) / table.sum()
    if table.shape == (2, 2):
        return (np.maximum(np.abs(table - exp) - 0.5, 0) ** 2 / exp).sum()
    return ((table - exp) ** 2 / exp).sum()


def test_anova_and_kruskal_match_numpy(spark, medium):
    df = duck(medium).execute(
        "SELECT DISTINCT ON (id) grade, TRY_CAST(regexp_extract(int_rate, '([0-9.]+)', 1) AS DOUBLE) AS r "
        "FROM loan_applications").fetchdf().dropna()
    got = {r.test: r for r in L.rate_anova_by_grade(spark, medium).collect()}
    groups = [g.r.to_numpy() for _, g in df.groupby("grade")]
    allv = df.r.to_numpy()
    ssb = sum(len(g) * (g.mean() - allv.mean()) ** 2 for g in groups)
    ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
    k, n = len(groups), len(allv)
    f = (ssb / (k - 1)) / (ssw / (n - k))
    assert np.isclose(got["anova"].statistic, f) and got["anova"].df_within == n - k
    ranks = df.r.rank(method="average").to_numpy()
    h = 12 / (n * (n + 1)) * sum(ranks[df.grade.to_numpy() == gname].sum() ** 2 / (df.grade == gname).sum()
                                 for gname in df.grade.unique()) - 3 * (n + 1)
    _, counts = np.unique(allv, return_counts=True)
    h /= 1 - (counts ** 3 - counts).sum() / (n ** 3 - n)
    assert np.isclose(got["kruskal"].statistic, h)


def test_odds_ratios_match_irls(spark, medium, loans):
    d = loans.dropna(subset=["fico_score", "dti", "annual_inc", "term_months", "home_ownership"])
    home = d.home_ownership.replace({"ANY": "OTHER", "NONE": "OTHER"})
    levels = sorted(x for x in home.unique() if x != "MORTGAGE")
    X = np.column_stack([np.ones(len(d)), d.fico_score / 100, d.dti, np.log(d.annual_inc + 1),
                         (d.term_months == 60).astype(float)] + [(home == lv).astype(float) for lv in levels])
    y = d.defaulted.to_numpy(dtype=float)
    beta = np.zeros(X.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-X @ beta))
        W = p * (1 - p)
        beta = beta + np.linalg.solve(X.T @ (X * W[:, None]), X.T @ (y - p))
    p = 1 / (1 + np.exp(-X @ beta))
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ (X * (p * (1 - p))[:, None]))))
    got = {r.term: r for r in L.default_odds_ratios(spark, medium).collect()}
    names = ["fico_per_100", "dti", "log_annual_inc", "term_60"] + [f"home_{lv}" for lv in levels]
    for i, name in enumerate(names, start=1):
        assert np.isclose(got[name].coef, beta[i], rtol=1e-4, atol=1e-6)
        assert np.isclose(got[name].ci_low, np.exp(beta[i] - 1.959964 * se[i]), rtol=1e-3)


def test_stratified_folds_law(spark, medium):
    rows = L.stratified_folds(spark, medium).collect()
    again = {r.id: r.fold for r in L.stratified_folds(spark, medium).collect()}
    for label in (0, 1):
        counts = np.bincount([r.fold for r in rows if r.defaulted == label], minlength=5)
        assert counts.max() - counts.min() <= 1
    assert all(again[r.id] == r.fold for r in rows)


def test_default_model_scores_only_later_loans(spark, medium, tmp_path):
    metrics = L.run_default_model(spark, medium, str(tmp_path))
    scores = spark.read.parquet(str(tmp_path / "test_scores")).toPandas()
    feats = duck(medium).execute(L.LOAN_FEATURES_POINT_IN_TIME_SQL).fetchdf().sort_values(["issue_month", "id"])
    cut = int(np.floor(0.85 * len(feats)))
    assert set(scores.id) == set(feats.id.iloc[cut:])
    assert scores.default_prob.between(0, 1).all()
    assert metrics["test_rows"] == len(feats) - cut
    from yardstick.operators.modelling import StackedEnsemble
    assert StackedEnsemble.load(str(tmp_path / "model")).columns == L.MODEL_NUMERIC


def test_feature_pipeline_reuses_saved_median(spark, tmp_path):
    import pandas as pd
    from pyspark.ml import PipelineModel
    from yardstick.operators.features import feature_pipeline
    # Loans made up for the test; the last has no income, score, employment or unemployment figure.
    rows = pd.DataFrame({
        "installment": [210.0, 1050.0, 95.0, 120.0], "annual_inc": [42000.0, 84000.0, 28500.0, None],
        "dti": [12.0, 31.0, 6.0, 20.0], "fico_score": [745.0, 699.0, 600.0, None], "emp_years": [3, 12, 0, None],
        "verification_status": ["Verified", "Verified", "Not Verified", "Verified"],
        "unemployment_rate": [6.0, 3.5, 8.0, None], "fed_funds_rate": [1.5, 0.25, 4.5, 3.0],
        "cpi_yoy_pct": [5.5, 1.0, 3.0, 7.0]})
    df = spark.createDataFrame(rows)
    model = feature_pipeline().fit(df)
    model.write().overwrite().save(str(tmp_path / "fp"))
    out = PipelineModel.load(str(tmp_path / "fp")).transform(df).toPandas()
    # Monthly incomes: 3500, 7000, 2375, and for the last the median of the others, 3500.
    assert np.allclose(out.debt_burden, [0.06, 0.15, 0.04, 120 / 3500])
    assert list(out.dti_x_unemployment) == [72.0, 108.5, 48.0, 100.0]
    assert list(out.fico_bucket[:3]) == [5, 3, 1] and out.fico_bucket.isna()[3]
    assert np.allclose(out.employment_stability, [0.45, 1.0, 0.0, 0.15])
    assert list(out.low_rate) == [0, 1, 0, 0] and list(out.high_rate) == [0, 0, 1, 0]
    assert list(out.high_unemployment) == [0, 0, 1, 0] and list(out.high_inflation) == [1, 0, 0, 1]


def test_classifier_comparison_covers_every_learner(spark, small):
    from yardstick.plans.lending import clean_loan_book, default_classifier_comparison

    got = default_classifier_comparison(spark, small).toPandas().set_index("model")
    assert set(got.index) == {"majority_baseline", "naive_bayes", "logistic", "linear_svm", "decision_tree",
                              "random_forest", "boosting"}
    held_out = len(clean_loan_book(spark, small).toPandas()) - int(len(clean_loan_book(spark, small).toPandas()) * 0.85)
    assert ((got.tp + got.fp + got.tn + got.fn) == held_out).all()
    baseline = got.loc["majority_baseline", "auc"]
    assert baseline is None or np.isnan(baseline) or baseline == 0.5   # every loan gets the same score
    assert ((got.accuracy >= 0) & (got.accuracy <= 1)).all()


def test_forest_depth_tuning_picks_best_validation_depth(spark, small):
    from yardstick.plans.lending import FOREST_DEPTHS, forest_depth_tuning

    got = forest_depth_tuning(spark, small).toPandas().set_index("max_depth")
    assert sorted(got.index) == FOREST_DEPTHS and got.chosen.sum() == 1
    best = got.valid_auc.max()
    chosen = got.index[got.chosen][0]
    assert got.loc[chosen, "valid_auc"] == best and chosen == min(got.index[got.valid_auc == best])
    assert got.test_auc.notna().sum() == 1 and not np.isnan(got.loc[chosen, "test_auc"])


def test_importance_drift_spearman(spark, small):
    from yardstick.plans.lending import MODEL_COLUMNS, default_importance_drift

    got = default_importance_drift(spark, small).toPandas()
    assert sorted(got.feature) == sorted(MODEL_COLUMNS)
    want = got.earlier_importance.rank().corr(got.later_importance.rank())
    assert abs(got.spearman.iloc[0] - want) < 1e-9
    assert (got.earlier_rank == got.earlier_importance.rank(ascending=False, method="min").astype(int)).all()
