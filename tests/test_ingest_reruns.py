"""Ingest jobs replace whole days on a rerun, and reports cope with empty arms and one-class windows. All rows are made up."""

import datetime as dt

import pandas as pd

from yardstick.plans import devices, scoring
from yardstick.sources import web_export as W
from yardstick.sources.schemas import DDL


def hit(export_day, day, user, name="page_view"):
    micros = int(dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc).timestamp() * 1e6)
    return {"event_date": export_day, "event_timestamp": micros, "event_name": name, "user_pseudo_id": user, "event_params": [],
            "device": {}, "geo": {}, "traffic_source": {}, "items": []}


def days_and_users(table):
    return sorted((str(r.export_date), str(r.event_day), r.user_pseudo_id) for r in table.collect())


def test_rerun_of_an_export_day_replaces_all_its_rows(spark, tmp_path):
    def export(*rows):
        return spark.createDataFrame(list(rows), DDL["web_events"])

    table, rejected = str(tmp_path / "t"), str(tmp_path / "q")
    first = export(hit("20250102", "2025-01-02", "a"), hit("20250102", "2025-01-01", "late"), hit("20250102", "2025-01-02", "a"),
                   hit("20250103", "2025-01-03", "b"), hit("20250103", "2025-01-03", None))
    W.ingest(first, table, rejected)
    want = [("2025-01-02", "2025-01-01", "late"), ("2025-01-02", "2025-01-02", "a"), ("2025-01-03", "2025-01-03", "b")]
    assert days_and_users(W.ingest(first, table, rejected)) == want
    corrected = export(hit("20250102", "2025-01-02", "a"), hit("20250103", "2025-01-03", "not read"))
    assert days_and_users(W.ingest(corrected, table, rejected, end="20250102")) == want[1:]
    no_users = export(hit("20250102", "2025-01-02", None))
    assert days_and_users(W.ingest(no_users, table, rejected)) == want[2:]


def test_sessions_of_a_day_without_valid_rows_go(spark, tmp_path):
    good = {"session_id": 1, "started_at": dt.datetime(2025, 1, 1, 5), "playback_ms": 5.0, "buffer_ms": 0.0, "request_latency_ms": 1.0}
    other = good | {"session_id": 2, "started_at": dt.datetime(2025, 1, 2, 5)}

    def load(*rows):
        spark.createDataFrame(list(rows), DDL["device_sessions"]).write.mode("overwrite").parquet(str(tmp_path / "device_sessions.parquet"))
        return sorted(r.session_id for r in devices.write_device_sessions(
            devices.checked_sessions(spark, str(tmp_path)), str(tmp_path / "t"), str(tmp_path / "q")).collect())

    assert load(good, other) == load(good, other) == [1, 2]
    assert load(good | {"buffer_ms": -1.0}) == [2]


def test_concept_drift_without_both_classes_in_a_window(spark, tmp_path):
    start = dt.datetime(2025, 1, 1)
    log, outcomes = [], []
    for i in range(60):
        log.append({"request_id": f"r{i}", "applicant_id": "a", "model_version": "v", "model_role": "champion", "status_code": 200,
                    "default_prob": i / 60, "decision": "deny", "decision_threshold": 0.5, "features": {}, "home_ownership": "RENT",
                    "addr_state": "CA", "latency_ms": 1.0, "created_at": start + dt.timedelta(minutes=i)})
        outcomes.append({"request_id": f"r{i}", "actual_default": int(i in (3, 5)), "observed_at": start + dt.timedelta(days=9)})
    for name, rows in (("score_log", log), ("outcome_log", outcomes)):
        spark.createDataFrame(rows, DDL[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    row = scoring.concept_drift(spark, str(tmp_path), window=20).first()
    assert (row.baseline_auc, row.current_auc, row["drop"], row.drift) == (None, None, None, False)
    assert scoring.concept_drift(spark, str(tmp_path), window=60).first().baseline_auc is not None
