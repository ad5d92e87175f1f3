"""Skew reduction, class balancing, stratified samples, text cleaning,
audience slices and median splits on small rows built here."""

import datetime as dt
import math

import numpy as np
import pandas as pd

from yardstick.operators.product import slice_audience
from yardstick.operators.quality import clean_and_dedupe
from yardstick.operators.sampling import class_weights, reduce_skew, stratified_sample, upsample_to_majority
from yardstick.operators.statistics import median_split


def test_reduce_skew_methods(spark):
    vals = [0.0, 1.0, 9.0, 99.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    for method, fn in (("log1p", np.log1p), ("log10", lambda x: np.log10(x + 1)), ("sqrt", np.sqrt),
                       ("reflected_log", lambda x: np.log1p(99.0 + 1 - x))):
        got = reduce_skew(df, "x", method, "y").toPandas()
        have = got.dropna(subset=["x"]).sort_values("x")
        assert np.allclose(have.y.to_numpy(), fn(have.x.to_numpy()))
        assert got.y.isna().sum() == 1


def test_class_weights_and_upsampling(spark):
    rows = [(i, 1 if i % 5 == 0 else 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "id long, y int")
    w = class_weights(df, "y").toPandas()
    counts = w.y.value_counts()
    for label, n in counts.items():
        assert math.isclose(w[w.y == label].class_weight.iloc[0], 1000 / (2 * n), rel_tol=1e-12)
    assert math.isclose((w.class_weight * 1).groupby(w.y).sum().iloc[0], 500.0)
    up = upsample_to_majority(df, "y", "id").toPandas()
    sizes = up.y.value_counts()
    assert sizes[0] == 800 and sizes[1] == 800           # ratio 4 is whole, so the count is exact
    assert (up[up.y == 0]["copy"] == 0).all()


def test_stratified_sample_caps_each_top_group(spark):
    groups = ["big"] * 500 + ["mid"] * 60 + ["small"] * 5 + ["tiny"] * 2 + [None] * 10
    df = spark.createDataFrame([(i, g) for i, g in enumerate(groups)], "id long, g string")
    got = stratified_sample(df, "id", "g", top=3, n=50).toPandas()
    assert got.g.value_counts().to_dict() == {"big": 50, "mid": 50, "small": 5}
    again = stratified_sample(df.repartition(5), "id", "g", top=3, n=50).toPandas()
    assert sorted(got.id) == sorted(again.id)
    assert len(stratified_sample(df, "id", None, n=20).toPandas()) == 20


def test_clean_and_dedupe_counts_removed_rows(spark):
    # Made-up employer names with stray spaces and mixed case.
    rows = [("  acme   corp ", 1), ("Acme Corp", 1), ("ACME corp", 1), ("beta", 2), (None, 3), (None, 3)]
    df = spark.createDataFrame(rows, "name string, n int")
    clean, report = clean_and_dedupe(df, ["name"])
    assert sorted((r.name or "", r.n) for r in clean.collect()) == [("", 3), ("Acme Corp", 1), ("Beta", 2)]
    r = report.first()
    assert (r.rows_in, r.rows_out, r.rows_removed) == (6, 3, 3)


def test_slice_audience_filters_and_semi_join(spark):
    d = dt.date
    events = spark.createDataFrame([
        ("u1", d(2025, 1, 1), "mobile"), ("u1", d(2025, 1, 5), "desktop"), ("u2", d(2025, 1, 3), "mobile"),
        (None, d(2025, 1, 3), "mobile"), ("u3", d(2025, 1, 3), "mobile")],
        "user_pseudo_id string, event_day date, device_category string")
    users = spark.createDataFrame([("u1",), ("u2",)], "user_pseudo_id string")
    got = slice_audience(events, users, "2025-01-02", "2025-01-31", {"device_category": ["mobile"], "other": []})
    assert sorted(r.user_pseudo_id for r in got.collect()) == ["u2"]
    assert slice_audience(events).count() == 4


def test_median_split_counts(spark):
    rows = [("a", 2020, float(v)) for v in [1, 2, 3, 4]] + [("a", 2021, 2.5), ("b", 2020, 7.0), ("b", 2020, None)]
    df = spark.createDataFrame(rows, "g string, yr int, v double")
    got = median_split(df, ["g"], "v", "yr").toPandas().set_index(["g", "yr", "level"]).rows.to_dict()
    pdf = pd.DataFrame(rows, columns=["g", "yr", "v"]).dropna()
    med = pdf.groupby("g").v.median()
    pdf["level"] = np.where(pdf.v >= pdf.g.map(med), "High", "Low")
    assert got == pdf.groupby(["g", "yr", "level"]).size().to_dict()
