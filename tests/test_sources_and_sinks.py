"""Key merges, nested JSON reading and partitioned rewrites."""

import json
import os
import tempfile

from yardstick.sources.sinks import merge_by_key, write_partitions, write_report
from yardstick.sources.tables import read_json


def test_merge_by_key_ignore_and_overwrite(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    new = spark.createDataFrame([(2, "B"), (3, "c"), (3, "c")], "k int, v string")
    ignore = sorted(tuple(r) for r in merge_by_key(old, new, ["k"], "ignore").collect())
    overwrite = sorted(tuple(r) for r in merge_by_key(old, new, ["k"], "overwrite").collect())
    assert ignore == [(1, "a"), (2, "b"), (3, "c")]
    assert overwrite == [(1, "a"), (2, "B"), (3, "c")]
    again = merge_by_key(merge_by_key(old, new, ["k"], "ignore"), new, ["k"], "ignore")
    assert again.count() == 3


def test_read_json_array_and_keyed_object(spark):
    folder = tempfile.mkdtemp(prefix="json-", dir=os.environ.get("TMPDIR", "/tmp"))
    # Made-up register entries for the test.
    with open(os.path.join(folder, "list.json"), "w") as f:
        json.dump({"records": [{"name": "Ann", "place": "X"}, {"name": "Bo", "place": None}]}, f, indent=2)
    got = read_json(spark, os.path.join(folder, "list.json"),
                    "records array<struct<name string, place string>>", root="records").orderBy("position").collect()
    assert [(r.position, r.name, r.place) for r in got] == [(0, "Ann", "X"), (1, "Bo", None)]
    with open(os.path.join(folder, "map.json"), "w") as f:
        json.dump({"cases": {"c1": {"name": "Ann"}, "c2": {"name": "Cy"}}}, f, indent=2)
    got = read_json(spark, os.path.join(folder, "map.json"), "cases map<string, struct<name string>>",
                    root="cases", keyed=True).orderBy("id").collect()
    assert [(r.id, r.name) for r in got] == [("c1", "Ann"), ("c2", "Cy")]


def test_write_partitions_replaces_only_present_days(spark):
    folder = tempfile.mkdtemp(prefix="parts-", dir=os.environ.get("TMPDIR", "/tmp"))
    path = os.path.join(folder, "t")
    first = spark.createDataFrame([("d1", i) for i in range(50)] + [("d2", 1)], "day string, v int")
    write_partitions(first, path, ["day"])
    write_partitions(spark.createDataFrame([("d2", 7), ("d2", 8)], "day string, v int"), path, ["day"])
    write_partitions(spark.createDataFrame([("d2", 7), ("d2", 8)], "day string, v int"), path, ["day"])
    back = spark.read.parquet(path)
    assert back.where("day = 'd1'").count() == 50
    assert sorted(r.v for r in back.where("day = 'd2'").collect()) == [7, 8]


def test_write_report_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="report-", dir=os.environ.get("TMPDIR", "/tmp"))
    df = spark.createDataFrame([("a", 1.5), ("b", None)], "k string, v double")
    for fmt in ("csv", "json", "parquet"):
        path = os.path.join(folder, fmt)
        write_report(df, path, fmt)
        reader = {"csv": lambda p: spark.read.schema("k string, v double").option("header", True).csv(p),
                  "json": lambda p: spark.read.schema("k string, v double").json(p),
                  "parquet": spark.read.parquet}[fmt]
        assert sorted((r.k, r.v) for r in reader(path).collect()) == [("a", 1.5), ("b", None)]


def test_text_features(spark):
    from yardstick.functions.fingerprint import text_features

    df = spark.createDataFrame([("  two  words ",), ("",), (None,)], "q string")
    got = df.select("q", *[c.alias(n) for n, c in text_features("q").items()]).collect()
    assert [(r.text_chars, r.text_tokens) for r in got] == [(13, 2), (0, 0), (None, None)]
    assert got[0].text_id is not None and got[2].text_id is None


def test_cohort_extremes_top_and_bottom(spark):
    import datetime as dt

    from yardstick.operators.product import cohort_extremes

    rows = [(dt.date(2025, 1, 7) + dt.timedelta(weeks=i), 4, 100, r, r / 100) for i, r in enumerate([10, 50, 30, 30, 70, 20, 60])]
    rows.append((dt.date(2025, 1, 7), 3, 100, 99, 0.99))          # another age, ignored
    df = spark.createDataFrame(rows, "cohort_week date, weeks_since int, cohort_size long, active_users long, retention double")
    got = cohort_extremes(df, 4, 2).collect()
    best = [r.retention for r in sorted(got, key=lambda r: r.rank) if r.extreme == "best"]
    worst = [(r.retention, r.cohort_week.day) for r in sorted(got, key=lambda r: r.rank) if r.extreme == "worst"]
    assert best == [0.7, 0.6] and worst == [(0.1, 7), (0.2, 11)]
