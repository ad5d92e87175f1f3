"""Streams give the same result however their table is cut into files, also one file per batch and after restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from yardstick.sources.batches import read_batches, write_batch
from yardstick.sources.schemas import DDL
from yardstick.streaming import score_stream as SS

JOBS = [SS.ingest_score_stream, SS.stream_label_join, SS.stream_service_metrics, SS.stream_window_drift, SS.stream_feature_state]


@pytest.fixture(scope="module")
def scattered(spark, medium, tmp_path_factory):
    """The tables in four files each, with rows dealt by a hash, so that no file is in order of time."""
    folder = str(tmp_path_factory.mktemp("scattered"))
    for name in ("score_log", "outcome_log"):
        for part in range(4):
            rows = spark.read.parquet(os.path.join(medium, f"{name}.parquet"))
            rows = rows.where(F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(4)) == part)
            rows.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def comparable(df):
    maps = [F.to_json(F.map_from_entries(F.array_sort(F.map_entries(c)))).alias(c) if t.startswith("map") else
            F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes]
    return sorted(map(str, df.select(*maps).collect()))


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_file_layout_does_not_matter(spark, medium, scattered, job):
    assert comparable(job(spark, scattered, files_per_batch=1)) == comparable(job(spark, medium)) != []


def test_replayed_batch_replaces_its_own_rows_only(spark, tmp_path):
    table = str(tmp_path / "t")
    rows = spark.range(5).withColumn("day", F.lit("2025-01-01").cast("date"))
    assert read_batches(spark, table, rows.schema).count() == 0
    write_batch(rows, table, 0, ("day",))
    write_batch(rows, table, 1, ("day",))  # an attempt that stopped before the stream noted it
    write_batch(rows.where("id < 2"), table, 1, ("day",))
    assert read_batches(spark, table, rows.schema).groupBy("batch_id").count().orderBy("batch_id").collect() == [(0, 5), (1, 2)]


def test_unreadable_labels_stop_the_reader(spark, tmp_path):
    folder = tmp_path / "t" / "batch_id=0"
    folder.mkdir(parents=True)
    (folder / "part-0.parquet").write_text("made-up damage")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_batches(spark, str(tmp_path / "t"), spark.range(1).schema).count()


def request(request_id, day=1, status=200, prob=0.2):
    """A made-up scoring request; without a day it has no time."""
    return {"request_id": request_id, "applicant_id": "a", "model_version": "v", "model_role": "champion", "status_code": status,
            "default_prob": prob, "decision": None, "decision_threshold": 0.5, "features": {"dti": 9.0}, "home_ownership": "RENT",
            "addr_state": "CA", "latency_ms": 1.0, "created_at": day and dt.datetime(2025, 1, day, 12)}


def ingest(spark, tmp_path, *files):
    """Ids of the scored and of the failed requests, one batch for each file."""
    for rows in files:
        spark.createDataFrame(rows, DDL["score_log"]).coalesce(1).write.mode("append").parquet(str(tmp_path / "score_log.parquet"))
    out, failed = str(tmp_path / "scored"), str(tmp_path / "failed")
    SS.run_ingest(spark, str(tmp_path), out, failed, str(tmp_path / "progress"), files_per_batch=1).awaitTermination()
    return [sorted(r.request_id for r in SS.logged_predictions(spark, path).collect()) for path in (out, failed)]


def test_copies_in_later_batches_are_left_out(spark, tmp_path):
    first = [request("a"), request("a"), request("b", 2, 500, None), request("both"), request("both", 1, 422), request("no time", None)]
    second = [request("a"), request("b", 2, 500, None), request("both", 1, 422), request("c", 3), request("no time", None)]
    assert ingest(spark, tmp_path, first, second, [request("b", 2, 500, None)]) == [
        ["a", "both", "c", "no time", "no time"], ["b", "both"]]


def test_kept_batch_has_only_the_columns_it_writes(spark, tmp_path, monkeypatch):
    plans, append_new = [], SS.append_new

    def noted(rows, *args):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return append_new(rows, *args)

    monkeypatch.setattr(SS, "append_new", noted)
    assert ingest(spark, tmp_path, [request("a"), request("b", 2, 500, None)]) == [["a"], ["b"]]
    assert len(plans) == 2 and all("InMemoryRelation" in plan for plan in plans)
    assert not any(column in plan for plan in plans for column in ("features", "latency_ms", "addr_state"))
