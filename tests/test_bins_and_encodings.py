"""Histograms, one-hot indicators, rule-based categories and equal-width PSI
against direct NumPy computations on small rows built here."""

import math

import numpy as np

from yardstick.operators.drift import psi_equal_width
from yardstick.operators.features import map_categories, one_hot
from yardstick.operators.statistics import histogram


def test_two_way_histogram_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=200), rng.exponential(size=200)
    rows = [(float(a), float(b)) for a, b in zip(x, y)] + [(None, 1.0)]
    got = histogram(spark.createDataFrame(rows, "x double, y double"), [], "x", 4, "y", 3).toPandas()
    want, _, _ = np.histogram2d(x, y, bins=[4, 3], range=[[x.min(), x.max()], [y.min(), y.max()]])
    have = np.zeros((4, 3))
    for r in got.itertuples():
        have[r.x_bin, r.y_bin] = r.count
    assert np.array_equal(have, want) and got["count"].sum() == 200


def test_one_hot_sorted_levels_and_unseen(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("c",)], "g string")
    got = one_hot(df, ["g"], drop_first=True).toPandas()
    assert [c for c in got.columns if c.startswith("g_")] == ["g_b", "g_c"]
    fixed = one_hot(df, ["g"], levels={"g": ["a", "b"]}).toPandas()
    assert fixed[fixed.g == "c"][["g_a", "g_b"]].to_numpy().tolist() == [[0, 0]]
    assert fixed[fixed.g.isna()][["g_a", "g_b"]].to_numpy().tolist() == [[0, 0]]


def test_map_categories_first_rule_wins(spark):
    # Made-up job titles for the test.
    rows = [("  Registered Nurse",), ("RN",), ("nurse manager",), ("Sales Manager",), ("pilot",), (None,)]
    rules = [("exact", "rn", "Health"), ("keyword", "nurse", "Health"), ("prefix", "sales", "Sales"),
             ("keyword", "manager", "Mgmt")]
    got = [r.s for r in map_categories(spark.createDataFrame(rows, "t string"), "t", rules, "s").collect()]
    assert got == ["Health", "Health", "Health", "Sales", "Other", "Other"]


def test_psi_equal_width_matches_numpy(spark):
    rng = np.random.default_rng(5)
    ref, cur = rng.normal(0, 1, 300), rng.normal(0.5, 1.2, 200)
    r = spark.createDataFrame([("f", float(v)) for v in ref], "feature string, value double")
    c = spark.createDataFrame([("f", float(v)) for v in cur] + [("f", None)], "feature string, value double")
    got = psi_equal_width(r, c, ["feature"], "value", 10).first().psi
    lo, hi = min(ref.min(), cur.min()), max(ref.max(), cur.max())
    rs = np.histogram(ref, bins=10, range=(lo, hi))[0] / len(ref) + 1e-8
    cs = np.histogram(cur, bins=10, range=(lo, hi))[0] / len(cur) + 1e-8
    assert math.isclose(got, float(((cs - rs) * np.log(cs / rs)).sum()), rel_tol=1e-9)
