"""Reports of experiments and models against direct computations over the same prepared rows."""

import math

import numpy as np

from yardstick.plans import scoring, search


def t_tail(t, df, steps=200_000):
    """Two-sided p-value of Student's t, by integrating its density up to ``t``."""
    scale = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
    x = np.linspace(0, abs(t), steps + 1)
    density = scale * (1 + x * x / df) ** (-(df + 1) / 2)
    return 1 - 2 * float(np.sum((density[1:] + density[:-1]) / 2) * abs(t) / steps)


def test_segment_effects(spark, medium):
    rows = search.telemetry(spark, medium).select("experiment_id", "user_segment", "treatment", "dwell_time_seconds").toPandas()
    rows = rows.dropna(subset=["dwell_time_seconds"])
    want = {}
    for (experiment, segment), group in rows.groupby(["experiment_id", "user_segment"], dropna=False):
        arms = [group.loc[group.treatment == arm, "dwell_time_seconds"].to_numpy() for arm in (0, 1)]
        if min(map(len, arms)) > 10:
            want[experiment, segment if isinstance(segment, str) else None] = arms
    got = {(r.experiment_id, r.user_segment): r for r in search.segment_effects(spark, medium).collect()}
    assert got.keys() == want.keys() and len(got) >= 12
    for key, (control, treated) in want.items():
        a, b = (x.var(ddof=1) / len(x) for x in (control, treated))
        diff, df = treated.mean() - control.mean(), (a + b) ** 2 / (a * a / (len(control) - 1) + b * b / (len(treated) - 1))
        assert (got[key].n_control, got[key].n_treatment) == (len(control), len(treated))
        assert math.isclose(got[key].diff, diff, rel_tol=1e-9)
        assert math.isclose(got[key].p_value, t_tail(diff / math.sqrt(a + b), df), rel_tol=1e-3, abs_tol=1e-6)
        assert math.isclose((got[key].ci_low + got[key].ci_high) / 2, diff, abs_tol=1e-9)


def test_group_fairness(spark, medium):
    columns = ["home_ownership", "actual_default", "default_prob", "decision_threshold"]
    rows = scoring.labelled_predictions(spark, medium).select(*columns).toPandas()
    got = {r.home_ownership: r for r in scoring.group_fairness(spark, medium).collect()}
    want = {}
    for name, group in rows.groupby("home_ownership"):
        bad, p = group.actual_default.to_numpy() == 1, group.default_prob.to_numpy()
        denied = p >= group.decision_threshold.to_numpy()
        wins = (p[bad][:, None] > p[~bad]) + 0.5 * (p[bad][:, None] == p[~bad])
        want[name] = [len(group), 1 - denied.mean(), denied[bad].mean() if bad.any() else 0, denied[~bad].mean() if (~bad).any() else 0,
                      bad[denied].mean() if denied.any() else 0, wins.mean() if wins.size else None, bad.mean()]
    assert got.keys() == want.keys()
    for name, values in want.items():
        for found, value in zip(got[name][1:8], values, strict=True):
            assert (found is None and value is None) or math.isclose(found, value, abs_tol=1e-4)
    approval, tpr, fpr = (np.ptp([w[i] for w in want.values()]) for i in (1, 2, 3))
    one = next(iter(got.values()))
    assert math.isclose(one.parity_gap, approval, abs_tol=2e-4) and math.isclose(one.odds_gap, max(tpr, fpr), abs_tol=2e-4)
    assert one.flagged == (max(one.parity_gap, one.odds_gap) > 0.10)


def test_retrain_decisions(spark, medium):
    drifted = sum(r.drifted for r in scoring.feature_drift_psi(spark, medium).collect())
    concept = {r.model_version: r for r in scoring.concept_drift(spark, medium).collect()}
    got = {r.model_version: r for r in scoring.retrain_decisions(spark, medium).collect()}
    assert got.keys() == concept.keys()
    champion = [r.current_auc for r in got.values() if r.model_role == "champion"]
    for version, row in got.items():
        assert row.drifted_features == drifted and row.retrain == bool(drifted or concept[version].drift)
        better = not champion or row.current_auc - max(champion) >= 0.005
        assert row.promote == (row.model_role == "challenger" and better)


def test_reason_codes_rank_contributions(spark, medium):
    rows = scoring.reason_codes(spark, medium).toPandas()
    assert len(rows) and not rows.duplicated(["applicant_id", "rank"]).any() and not rows.duplicated(["applicant_id", "feature"]).any()
    sizes = rows.sort_values(["applicant_id", "rank"]).assign(size=lambda r: r.contribution.abs())
    assert (sizes.groupby("applicant_id")["size"].diff().dropna() <= 1e-12).all()
    assert (rows.reason.notna() == (rows["rank"] <= 3)).all()
    raised = rows.reason.dropna().str.endswith("raised the risk")
    assert (raised == (rows.loc[raised.index, "contribution"] > 0)).all()
