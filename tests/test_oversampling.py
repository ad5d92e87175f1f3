"""Synthetic rows between neighbours, on made-up points with shared values and outliers."""

import random
from collections import Counter

import numpy as np

from yardstick.operators.oversampling import nearby_blocks, oversample_between_neighbours
from yardstick.plans.lending import oversampled_loans

NUMBERS = ["a", "b", "c"]
SCHEMA = "id long, a double, b double, c double, kind string, label int"


def points(count, rare, seed=2):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        a = rng.choice([10.0, rng.lognormvariate(0, 2)])  # half of all rows share one value
        rows.append((i, a, rng.gauss(0, 100), float(rng.randint(0, 3)), f"{'r' if i < rare else 'c'}{rng.randint(0, 2)}", int(i < rare)))
    return rows


def test_blocks_are_bounded(spark):
    same = [(i, 1.0, 2.0, 3.0, "x", 1) for i in range(3000)]
    for rows in (points(3000, 0), same):
        blocks = nearby_blocks(spark.createDataFrame(rows, SCHEMA), "id", NUMBERS, 200).groupBy("_block").count().collect()
        assert sum(r[1] for r in blocks) == 3000 and max(r[1] for r in blocks) <= 600


def test_synthetic_rows_lie_between_near_rows(spark):
    rows = points(5000, 1800)
    got = oversample_between_neighbours(spark.createDataFrame(rows, SCHEMA), "id", "label", NUMBERS, ["kind"], size=300).collect()
    real = [tuple(r)[:6] for r in got if r.neighbour_id is None]
    assert sorted(real) == sorted(rows)
    made = [r for r in got if r.neighbour_id is not None]
    assert len(made) == 5000 - 2 * 1800 and all(r.label == 1 for r in made)
    values = np.array([r[1:4] for r in rows])
    scaled = values / values.std(axis=0)
    near = 0
    for r in made:
        base, other = values[r.id], values[r.neighbour_id]
        assert r.id != r.neighbour_id and max(r.id, r.neighbour_id) < 1800 and r.kind in (rows[r.id][4], rows[r.neighbour_id][4])
        step, gap = np.array(r[1:4]) - base, other - base
        share = np.divide(step, gap, where=np.abs(gap) > 1e-6, out=np.full(3, np.nan))
        share = share[~np.isnan(share)]
        assert not len(share) or (np.ptp(share) < 1e-6 and -1e-9 <= share[0] <= 1 + 1e-9)
        distances = np.sort(np.linalg.norm(scaled[:1800] - scaled[r.id], axis=1))
        near += np.linalg.norm(scaled[r.neighbour_id] - scaled[r.id]) <= 2 * distances[5] + 1e-9
    assert near >= 0.8 * len(made)


def test_small_and_balanced_classes(spark):
    for rows in (points(50, 5), points(50, 25), points(50, 0), []):
        got = oversample_between_neighbours(spark.createDataFrame(rows, SCHEMA), "id", "label", NUMBERS, ["kind"])
        assert got.count() == len(rows)
    got = oversample_between_neighbours(spark.createDataFrame(points(50, 6), SCHEMA), "id", "label", NUMBERS, ["kind"])
    assert Counter(r.label for r in got.collect()) == {0: 44, 1: 44}


def test_loans_are_balanced(spark, medium):
    got = oversampled_loans(spark, medium).toPandas()
    assert got.defaulted.value_counts().nunique() == 1
    real = got[got.neighbour_id.isna()]
    assert real.base_id.is_unique and set(got.base_id) == set(real.base_id)
    known = real[real.defaulted == 1]
    made = got[got.neighbour_id.notna()]
    assert set(made.purpose) <= set(known.purpose) and set(made.neighbour_id) <= set(known.base_id)
