import os

import numpy as np
import pytest
from conftest import assert_same, duck

from yardstick.plans import scoring as SC
from yardstick.streaming import score_stream as SS

SQL = [
    (SS.ingest_score_stream, SC.INGEST_SCORE_STREAM_SQL),
    (SS.stream_label_join, SC.STREAM_LABEL_JOIN_SQL),
    (SC.stream_label_join_batch, SC.STREAM_LABEL_JOIN_SQL),
    (SC.model_classification_metrics, SC.MODEL_CLASSIFICATION_METRICS_SQL),
    (SC.model_ranking_metrics, SC.MODEL_RANKING_METRICS_SQL),
    (SC.threshold_sweep, SC.THRESHOLD_SWEEP_SQL),
    (SC.calibration_table, SC.CALIBRATION_TABLE_SQL),
    (SC.equalize_thresholds, SC.EQUALIZE_THRESHOLDS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL, ids=[j.__name__ for j, _ in SQL])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, base), sql, base)


def test_ingest_restart_adds_no_duplicates(spark, medium, tmp_path):
    out, q, ck = str(tmp_path / "out"), str(tmp_path / "q"), str(tmp_path / "ck")
    for _ in range(2):
        SS.run_ingest(spark, medium, out, q, ck).awaitTermination()
    df = spark.read.parquet(out)
    assert df.count() == df.select("request_id").distinct().count()
    failed = spark.read.parquet(q)
    assert failed.count() == failed.select("request_id").distinct().count() > 0


def test_service_metrics_counts_exact_and_percentiles_close(spark, medium):
    got = SS.stream_service_metrics(spark, medium).toPandas()
    got["window_start"] = got.window_start.astype("datetime64[ns]")
    log = duck(medium).execute(
        "SELECT DISTINCT ON (request_id) *, time_bucket(INTERVAL 5 MINUTE, created_at) AS w FROM score_log").fetchdf()
    log["w"] = (log.w.dt.tz_localize(None) if log.w.dt.tz is not None else log.w).astype("datetime64[ns]")
    log = log.rename(columns={"w": "window_start"})
    g = log.groupby(["window_start", "model_role"])
    want = g.size()
    assert len(got) == len(want)
    merged = got.set_index(["window_start", "model_role"]).join(want.rename("n"))
    assert (merged.requests == merged.n).all()
    err = g.status_code.apply(lambda s: (s != 200).mean())
    assert np.allclose(merged.error_rate.to_numpy(), err.reindex(merged.index).to_numpy())
    med = g.latency_ms.median().reindex(merged.index)
    lo = g.latency_ms.min().reindex(merged.index)
    hi = g.latency_ms.max().reindex(merged.index)
    assert ((merged.p50_ms >= lo) & (merged.p50_ms <= hi)).all()
    single = g.size().reindex(merged.index) == 1
    assert np.allclose(merged.p50_ms[single], med[single])


def test_window_drift_matches_batch_psi(spark, medium):
    from pyspark.sql import functions as F
    from yardstick.operators import drift as DR
    got = {(r.window_start, r.feature): r for r in SS.stream_window_drift(spark, medium).collect()}
    long = SC.feature_long(SC._scored_with_features(spark, medium)).where(F.col("value").isNotNull())
    ref = long.where(F.col("created_at") < F.lit(SC.REFERENCE_END).cast("timestamp"))
    edges = DR.decile_edges(ref, ["feature"])
    cur = long.withColumn("window_start", F.date_trunc("day", "created_at"))
    n = cur.groupBy("window_start", "feature").agg(F.count("*").alias("n")).where("n >= 50")
    cur = cur.join(n.select("window_start", "feature"), ["window_start", "feature"], "left_semi")
    tagged = cur.join(edges, "feature").withColumn("bin", DR.bin_index(F.col("value"), F.col("edges")))
    cc = tagged.where(F.col("bin").isNotNull()).groupBy("window_start", "feature", "bin").agg(F.count("*").alias("c"))
    rc = DR.binned_counts(ref, edges, ["feature"])
    keys = n.select("window_start", "feature")
    psi = DR.psi_from_counts(keys.join(rc, "feature"), cc, keys.join(edges, "feature"), ["window_start", "feature"])
    want = {(r.window_start, r.feature): r.psi for r in psi.collect()}
    assert set(want) == set(got)
    for k, v in want.items():
        assert np.isclose(got[k].psi, v)


def test_ranking_metrics_auc_brute_force(spark, medium):
    lab = duck(medium).execute(SC.LABELLED_SQL).fetchdf()
    for r in SC.model_ranking_metrics(spark, medium).collect():
        d = lab[lab.model_version == r.model_version]
        pos, neg = d[d.actual_default == 1].default_prob.to_numpy(), d[d.actual_default == 0].default_prob.to_numpy()
        gt = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
        assert np.isclose(r.roc_auc, gt / (len(pos) * len(neg)))


def test_feature_drift_matches_numpy(spark, medium):
    log = duck(medium).execute(
        "SELECT DISTINCT ON (request_id) * FROM score_log WHERE status_code = 200 AND default_prob IS NOT NULL").fetchdf()
    got = {r.feature: r for r in SC.feature_drift_psi(spark, medium).collect()}
    ts = log.created_at.dt.tz_localize(None) if log.created_at.dt.tz is not None else log.created_at
    for feat, r in got.items():
        vals = log.features.apply(lambda m: dict(m).get(feat) if m is not None else None)
        ref = vals[ts < np.datetime64("2025-01-31")].dropna().to_numpy(dtype=float)
        cur = vals[ts >= np.datetime64("2025-03-02")].dropna().to_numpy(dtype=float)
        assert (r.n_ref, r.n_cur) == (len(ref), len(cur))
        allv = np.sort(np.unique(np.concatenate([ref, cur])))
        F1 = np.searchsorted(np.sort(ref), allv, side="right") / len(ref)
        F2 = np.searchsorted(np.sort(cur), allv, side="right") / len(cur)
        assert np.isclose(r.ks, np.abs(F1 - F2).max())
        assert np.isclose(r.wasserstein, (np.abs(F1 - F2)[:-1] * np.diff(allv)).sum())
        edges = np.unique(np.percentile(ref, np.arange(0, 101, 10)))
        c = cur[(cur >= edges[0]) & (cur <= edges[-1])]
        rh = np.maximum(np.histogram(ref, edges)[0] / len(ref), 1e-4)
        ch = np.maximum(np.histogram(c, edges)[0] / max(len(c), 1), 1e-4)
        assert np.isclose(r.psi, ((ch - rh) * np.log(ch / rh)).sum(), atol=1e-9)


def test_latest_features_respects_ttl(spark, medium):
    rows = SC.latest_applicant_features(spark, medium).collect()
    import datetime
    as_of = datetime.datetime(2025, 3, 31, 23, 59, 59)
    assert all(as_of - datetime.timedelta(hours=1) < r.created_at <= as_of for r in rows)
    assert len({(r.applicant_id, r.model_version) for r in rows}) == len(rows)


def test_reason_code_faithfulness_is_spearman_of_summed_contributions(spark, small):
    from yardstick.plans.scoring import _surrogate, reason_code_faithfulness

    got = reason_code_faithfulness(spark, small).toPandas().set_index("model_version")
    filled, coefs, keys = _surrogate(spark, small)
    f = filled.toPandas()
    c = coefs.toPandas().pivot(index="model_version", columns="feature", values="coef")
    for v, sub in f.groupby("model_version"):
        total = sum(c.loc[v, k] * (sub[f"f_{k}"] - sub[f"m_{k}"]) for k in keys)
        want = total.rank().corr(sub["logit"].rank())
        assert abs(got.loc[v, "spearman"] - want) < 1e-9
        assert got.loc[v, "requests"] == len(sub)


def test_validate_records_rules_and_defaults(spark):
    from pyspark.sql import functions as F

    from yardstick.operators.quality import validate_records

    # Made-up scoring inputs: missing keys, out-of-range values and an extra key.
    rows = [("r1", {"fico": 700.0, "dti": 10.0}), ("r2", {"fico": 200.0}), ("r3", {"dti": -1.0, "extra": 1.0}),
            ("r4", {"fico": None, "dti": 0.0, "util": 80.0})]
    df = spark.createDataFrame(rows, "id string, f map<string, double>")
    got = validate_records(df, {k: F.col("f")[k] for k in ("fico", "dti", "util")},
                           {"fico": lambda v: (v >= 300) & (v <= 850), "dti": lambda v: v >= 0},
                           {"util": 50.0}).orderBy("id").collect()
    assert [sorted(r.violations) for r in got] == [
        [], ["dti_missing", "fico_out_of_bounds"], ["dti_out_of_bounds", "fico_missing"], ["fico_missing"]]
    assert [r.util for r in got] == [50.0, 50.0, 50.0, 80.0]


def test_score_request_validation_counts(spark, small):
    import pandas as pd

    from yardstick.plans.scoring import INPUT_DEFAULTS, REQUIRED_INPUTS, score_request_validation

    got = score_request_validation(spark, small).toPandas()
    log = pd.read_parquet(os.path.join(small, "score_log.parquet")).drop_duplicates("request_id")
    bounds = {"loan_amnt": lambda v: v > 0, "int_rate": lambda v: v > 0, "annual_inc": lambda v: v > 0,
              "dti": lambda v: v >= 0, "fico_score": lambda v: 300 <= v <= 850}
    assert set(bounds) == set(REQUIRED_INPUTS) and "revol_util" in INPUT_DEFAULTS
    want = {}
    for _, r in log.iterrows():
        feats = dict(r.features) if r.features is not None else {}
        broken = []
        for k, ok in bounds.items():
            v = feats.get(k)
            if v is None or (isinstance(v, float) and np.isnan(v)):
                broken.append(f"{k}_missing")
            elif not ok(v):
                broken.append(f"{k}_out_of_bounds")
        for b in broken:
            key = (r.model_version, int(r.status_code), b)
            want[key] = want.get(key, 0) + 1
    have = {(r.model_version, int(r.status_code), r.rule): r.violations for r in got.itertuples() if r.rule is not None}
    assert have == want


def test_challenger_share_by_day(spark, small):
    import math

    import pandas as pd

    from yardstick.plans.scoring import challenger_share_by_day

    got = challenger_share_by_day(spark, small).toPandas().set_index("day")
    log = pd.read_parquet(os.path.join(small, "score_log.parquet")).drop_duplicates("request_id")
    log["day"] = pd.to_datetime(log.created_at, utc=True).dt.date
    for day, sub in log.groupby("day"):
        n, c = len(sub), int((sub.model_role == "challenger").sum())
        assert got.loc[day, "requests"] == n and got.loc[day, "challenger_requests"] == c
        z = (c / n - 0.2) / math.sqrt(0.2 * 0.8 / n)
        assert abs(got.loc[day, "p_value"] - math.erfc(abs(z) / math.sqrt(2))) < 1e-6
    assert ((got.hash_router_share >= 0) & (got.hash_router_share <= 1)).all()


def test_stream_feature_state_keeps_newest_request_per_key(spark, small):
    import pandas as pd

    from yardstick.streaming.score_stream import stream_feature_state

    got = stream_feature_state(spark, small).toPandas()
    log = pd.read_parquet(os.path.join(small, "score_log.parquet"))
    log = log[log.status_code == 200]
    newest = log.sort_values(["created_at", "request_id"]).groupby(["applicant_id", "model_version"]).tail(1)
    want = {(r.applicant_id, r.model_version): r.request_id for r in newest.itertuples()}
    have = {(r.applicant_id, r.model_version): r.request_id for r in got.itertuples()}
    assert len(have) == len(got) and have == want
    assert ((got.expires_at - got.created_at) == pd.Timedelta(hours=1)).all()
    assert set(got.status) <= {"latest", "expired"}
