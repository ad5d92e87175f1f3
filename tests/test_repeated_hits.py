"""Repeated hits count once, and the hits of a session stay together for the counts that follow. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from yardstick.plans import web
from yardstick.sources import web_export as W
from yardstick.sources.schemas import DDL

COLUMNS = ["user_pseudo_id", "event_day", "event_name", "session_id"]


def hit(user, minute, session=1, name="page_view", country="Chile", item=None):
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc).timestamp()
    params = [] if session is None else [{"key": "ga_session_id", "value": {"int_value": session}}]
    return {"event_date": "20250101", "event_timestamp": int((start + 60 * minute) * 1e6), "event_name": name, "user_pseudo_id": user,
            "event_params": params, "device": {}, "geo": {"country": country}, "traffic_source": {},
            "items": [{"item_category": item}] if item else []}


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_hits_of_a_user_and_hour_share_a_partition(spark, fixed_partitions):
    export = spark.createDataFrame([hit(user, minute) for user in ("a", "b") for minute in range(24 * 60)], DDL["web_events"])
    hits = W.flatten_events(export, columns=COLUMNS).withColumn("part", F.spark_partition_id())
    assert hits.count() == 2 * 24 * 60
    per_user = hits.groupBy("user_pseudo_id", "part").count().collect()
    assert all(r["count"] % 60 == 0 for r in per_user)  # whole hours
    assert len(per_user) > 4  # one user's day is spread


def test_counts_with_repeats_and_missing_values(spark, tmp_path):
    rows = [hit("a", 1), hit("a", 1), hit("a", 1, country="Peru"), hit("a", 59, 2), hit("a", 61, 2, "purchase", item="Hats"),
            hit("a", 61, 2, "purchase", item="Hats"), hit("b", 5, None, country=None), hit("b", 5, None, country=None), hit(None, 1), hit(None, 1)]
    spark.createDataFrame(rows, DDL["web_events"]).write.parquet(str(tmp_path / "web_events.parquet"))
    profiles = web.user_profiles(spark, str(tmp_path)).orderBy("user_pseudo_id")
    assert profiles.select("user_pseudo_id", "events", "sessions", "country", "is_converter").collect() == [
        ("a", 4, 2, "Chile", True), ("b", 1, 0, None, False)]
    features = web.user_behaviour_features(spark, str(tmp_path)).orderBy("user_pseudo_id")
    assert features.select("user_pseudo_id", "total_events", "sessions", "purchases", "item_categories").collect() == [
        ("a", 4, 2, 1, 1), ("b", 1, 0, 0, 0)]
    kept = W.flatten_events(spark.createDataFrame(rows, DDL["web_events"]), columns=COLUMNS)
    assert kept.where("user_pseudo_id IS NULL").count() == 1
