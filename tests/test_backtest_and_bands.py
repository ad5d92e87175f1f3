"""Replayed signals, balances and price lines against slow or exhaustive versions, on made-up prices."""

import datetime
import math
import random

import numpy as np
import pytest

from yardstick.operators.backtest import equity_curve, expects_rise, runs_test, tree_chances


def entropy(labels):
    shares = [labels.count(v) / len(labels) for v in set(labels)]
    return -sum(p * math.log(p) for p in shares) * len(labels)


def slow_chance(rows, labels, asked, leaf, depth):
    if depth and len(set(labels)) > 1:
        splits = []
        for f in range(len(asked)):
            for cut in sorted({r[f] for r in rows})[:-1]:
                left = [v for r, v in zip(rows, labels, strict=True) if r[f] <= cut]
                right = [v for r, v in zip(rows, labels, strict=True) if r[f] > cut]
                if min(len(left), len(right)) >= leaf:
                    splits.append((round(entropy(left) + entropy(right), 9), f, cut))
        if splits:
            _, f, cut = min(splits)
            side = [(r, v) for r, v in zip(rows, labels, strict=True) if (r[f] <= cut) == (asked[f] <= cut)]
            return slow_chance([r for r, _ in side], [v for _, v in side], asked, leaf, depth - 1)
    return sum(labels) / len(labels)


def test_trees_agree_with_slow_ones():
    rng = random.Random(4)
    for leaf in (1, 4):
        rows = [[rng.randint(0, 9) / 2 for _ in range(3)] for _ in range(40)]
        labels = [rng.random() < 0.3 + 0.1 * r[0] for r in rows]
        asked = [[rng.random() * 5 for _ in range(3)] for _ in range(20)]
        got = tree_chances(np.array(rows), np.array(labels), np.array(asked), leaf, 3)
        assert np.allclose(got, [[slow_chance(rows, labels, a, leaf, d) for a in asked] for d in (1, 2, 3)])


def test_a_pattern_is_learned_and_only_the_past_counts():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(300, 3))
    rose = features[:, 1] > 0
    found = [expects_rise(features, rose, now, 52) for now in range(100, 300)]
    assert np.mean(np.array(found) == rose[100:]) > 0.95
    later = rose.copy()
    later[200:] = ~later[200:]
    assert expects_rise(features, later, 200, 52) == expects_rise(features, rose, 200, 52)
    assert expects_rise(features, rose, 52, 52) is None and expects_rise(features, np.ones(300, bool), 200, 52) is None


def test_balance_stays_after_the_first_stop(spark):
    ratios = {"up": [1.5, 0.9, 1.6, 0.1, 3.0], "down": [0.7, 0.8, 9.0], "free": [1.1, 1.2], "idle": [5.0]}
    rows = [(k, i, r, k != "idle") for k, v in ratios.items() for i, r in enumerate(v)]
    got = equity_curve(spark.createDataFrame(rows, "k string, t int, ratio double, buy boolean"), "k", "t", "ratio", "buy")
    found = {k: [round(r.balance, 6) for r in sorted(got.where(got.k == k).collect(), key=lambda r: r.t)] for k in ratios}
    assert found == {"up": [150, 135, 216, 216, 216], "down": [70, 56, 56], "free": [110, 132], "idle": [100]}


def test_runs_of_outcomes(spark):
    outcomes = {"a": "++++---+++++--+++---", "b": "+-+-+-", "c": "++++", "d": "+"}
    rows = [(k, i, c == "+") for k, v in outcomes.items() for i, c in enumerate(v)]
    got = {r.k: r for r in runs_test(spark.createDataFrame(rows, "k string, t int, up boolean"), "k", "t", "up").collect()}
    for k, text in outcomes.items():
        a, b, n = text.count("+"), text.count("-"), len(text)
        runs = 1 + sum(x != y for x, y in zip(text, text[1:]))
        assert got[k].runs == runs
        if not b:
            assert got[k].runs_z is None and got[k].runs_p is None
            continue
        z = (runs - 2 * a * b / n - 1) / math.sqrt(2 * a * b * (2 * a * b - n) / (n * n * (n - 1)))
        assert math.isclose(got[k].runs_z, z) and math.isclose(got[k].runs_p, math.erfc(abs(z) / math.sqrt(2)), rel_tol=1e-6)


def penalty_loss(y, upper, height, slope):
    n = len(y)
    total = 0
    for i, v in enumerate(y):
        back = n - 1 - i
        error = v - (height - slope * back)
        total += (1 - back / 52) * (100 if (error > 0) == upper and error else 1) * error * error
    return total


def made_up_bars(weeks=170, seed=3):
    rng, bars = random.Random(seed), []
    for symbol, start in (("A", 0), ("B", 40)):
        price = 100.0
        for day in range(start * 7, weeks * 7):
            date = datetime.date(2020, 1, 6) + datetime.timedelta(days=day)
            if date.weekday() > 4 or rng.random() < 0.03:
                continue
            price *= math.exp(rng.gauss(0, 0.02))
            bars.append((symbol, date, None if rng.random() < 0.01 else price, price * 1.01, price * 0.99, price, 5))
    return bars + bars[:20]


BARS = "symbol string, trade_date date, open double, high double, low double, close double, volume long"
