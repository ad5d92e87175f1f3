"""Replay a rule that learns from the past, period by period, and judge what it would have earned."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from yardstick.functions.stats import normal_two_sided_p, zero_div

LEAF_SIZES = (5, 15, 30)
DEPTH = 4
CUTS = (0.5, 0.55, 0.6, 0.65)


def tree_chances(known: np.ndarray, rose: np.ndarray, asked: np.ndarray, leaf: int, depth: int = DEPTH) -> np.ndarray:
    """Chance of a rise for each row of ``asked``, by trees of depth 1 to ``depth`` (one row each).

    The trees learn ``rose`` from ``known`` by greatest drop in entropy, with at least ``leaf`` rows per leaf; of
    equal splits the first feature and the lowest value count. All depths come from one growing tree."""
    chances = np.empty((depth + 1, len(asked)))
    logs = np.arange(len(known) + 1, dtype=float)
    logs[1:] *= np.log(logs[1:])

    def grow(rows: np.ndarray, wanted: np.ndarray, level: int) -> None:
        ups = int(rose[rows].sum())
        chances[level:, wanted] = ups / len(rows)
        if level == depth or not len(wanted) or ups in (0, len(rows)) or len(rows) < 2 * leaf:
            return
        best = None
        for feature in range(known.shape[1]):
            order = rows[np.argsort(known[rows, feature], kind="stable")]
            values = known[order, feature]
            left = np.arange(leaf, len(rows) - leaf + 1)
            left = left[values[left - 1] < values[left]]
            if not len(left):
                continue
            up = np.cumsum(rose[order])[left - 1]
            right = len(rows) - left
            disorder = logs[left] - logs[up] - logs[left - up] + logs[right] - logs[ups - up] - logs[right - ups + up]
            at = int(disorder.argmin())
            if best is None or disorder[at] < best[0] - 1e-12:
                best = disorder[at], feature, values[left[at] - 1]
        if best:
            _, feature, cut = best
            below, under = known[rows, feature] <= cut, asked[wanted, feature] <= cut
            grow(rows[below], wanted[under], level + 1)
            grow(rows[~below], wanted[~under], level + 1)

    grow(np.arange(len(known)), np.arange(len(asked)), 0)
    return chances[1:]


def expects_rise(features: np.ndarray, rose: np.ndarray, now: int, trial: int) -> bool | None:
    """Whether a tree expects period ``now`` to rise; only earlier outcomes are looked at.

    It learns from the periods before the last ``trial`` ones. Size of leaves, depth and cut are those that do best on
    these ``trial`` periods, by the share of right signals plus a hundredth of signals per rise; the first of equals counts.
    None if there is nothing to learn from: no earlier periods, or one outcome only."""
    split = now - trial
    if split <= 0 or rose[:split].all() or not rose[:split].any():
        return None
    seen, best = rose[split:now], (-1.0, False)
    for leaf in LEAF_SIZES:
        for chances in tree_chances(features[:split], rose[:split], features[split:now + 1], leaf):
            for cut in CUTS:
                signals = chances[:-1] > cut
                count = signals.sum()
                merit = (signals & seen).sum() / max(count, 1) + 0.01 * count / max(seen.sum(), 1)
                if merit > best[0]:
                    best = merit, bool(chances[-1] > cut)
    return best[1]


def walk_forward(periods: DataFrame, key: str, time: str, features: list[str], rose: str, trial: int = 52, span: int = 26) -> DataFrame:
    """``periods`` (one row per ``key`` and ``time``, without nulls) with ``signal``, from the first that can have one.

    Each key's history, one short row per period, is cut into spans of ``span`` periods that are replayed in
    separate tasks, each with the history before it."""
    columns = [time, *features, rose]
    histories = periods.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("_history"))
    starts = F.explode(F.sequence(F.lit(0), F.size("_history") - 1, F.lit(span))).alias("_start")
    spans = histories.select(key, "_history", starts).select(key, "_start", F.slice("_history", 1, F.col("_start") + span).alias("_history"))
    tasks = int(periods.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    @F.pandas_udf(ArrayType(BooleanType()))
    def replay(start: pd.Series, outcomes: pd.Series, *inputs: pd.Series) -> pd.Series:
        found = []
        for first, ups, *values in zip(start, outcomes, *inputs, strict=True):
            known, ups = np.column_stack(values).astype(float), np.asarray(ups, bool)
            found.append([expects_rise(known, ups, now, trial) for now in range(first, len(ups))])
        return pd.Series(found)

    signals = replay("_start", F.col(f"_history.{rose}"), *[F.col(f"_history.{f}") for f in features])
    replayed = spans.repartition(tasks, key, "_start").withColumn("_signals", signals)
    own = F.slice("_history", F.col("_start") + 1, F.size("_signals"))
    rows = replayed.select(key, F.inline(F.arrays_zip(own.alias("row"), F.col("_signals").alias("signal"))))
    signals = rows.where(F.col("signal").isNotNull()).select(key, F.col(f"row.{time}").alias(time), "signal")
    return periods.join(signals, [key, time])


def equity_curve(periods: DataFrame, key: str, time: str, ratio: str, traded: str, out: str = "balance", start: float = 100.0,
                 upper: float = 200.0, lower: float = 60.0) -> DataFrame:
    """Add the balance after each period: ``start`` times the ratios of all traded periods so far; from the first
    period in which it reaches ``upper`` or ``lower`` it stays."""
    so_far = Window.partitionBy(key).orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    free = F.lit(start) * F.product(F.when(F.col(traded), F.col(ratio)).otherwise(1.0)).over(so_far)
    rows = periods.withColumn("_free", free)
    stopped = F.first(F.when((F.col("_free") >= upper) | (F.col("_free") <= lower), F.col("_free")), ignorenulls=True).over(so_far)
    return rows.withColumn(out, F.coalesce(stopped, "_free")).drop("_free")


def runs_test(periods: DataFrame, key: str, time: str, outcome: str) -> DataFrame:
    """Per key: whether true and false outcomes follow each other at random (Wald-Wolfowitz, normal approximation).

    ``runs`` counts stretches of equal outcomes; ``runs_z`` is below 0 if outcomes cluster and above if they alternate.
    It is null with one kind of outcome only. Null outcomes are left out."""
    before = F.lag(outcome).over(Window.partitionBy(key).orderBy(time))
    rows = periods.where(F.col(outcome).isNotNull()).select(key, F.col(outcome).alias("up"), before.alias("before"))
    counts = rows.groupBy(key).agg(F.count_if("up").cast("double").alias("a"), F.count_if(~F.col("up")).cast("double").alias("b"),
                                   F.count_if(F.col("before").isNull() | (F.col("before") != F.col("up"))).alias("runs"))
    both, n = 2 * F.col("a") * F.col("b"), F.col("a") + F.col("b")
    spread = F.sqrt(F.try_divide(both * (both - n), n * n * (n - 1)))
    tested = counts.select(key, "runs", F.try_divide(F.col("runs") - F.try_divide(both, n) - 1, spread).alias("runs_z"))
    return tested.withColumn("runs_p", normal_two_sided_p(F.col("runs_z")))


def signal_metrics(periods: DataFrame, key: str, signal: str, rose: str) -> DataFrame:
    """Per key: periods, signals, the share of signals that were right, of periods with a signal, and of right calls."""
    signals, right = F.count_if(signal), F.count_if(F.col(signal) & F.col(rose))
    return periods.groupBy(key).agg(F.count("*").alias("periods"), signals.alias("signals"), zero_div(right, signals).alias("precision"),
                                    zero_div(signals, F.count("*")).alias("signal_share"),
                                    F.avg((F.col(signal) == F.col(rose)).cast("double")).alias("accuracy"))
