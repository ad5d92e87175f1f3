"""Media mix modelling: carry-over, saturation, seasonal controls, a regression
with non-negative channel effects per market, and channel contributions.

Spend and outcome are first reduced to one row per (market, period), so the
windows below run over calendar-sized series, never over raw rows.  The
regression is fitted from Gram-matrix sums (X'X, X'y) aggregated per market;
only those p x p sums reach the small per-market solve, which runs in
``applyInPandas`` on the executors.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardstick.session import stored


def adstock(panel: DataFrame, keys: list[str], time: str, value: str, alpha: float, max_lag: int | None = None,
            out: str | None = None) -> DataFrame:
    """Geometric carry-over a[t] = x[t] + α·a[t−1].  The series must be dense
    (one row per period, zeros where nothing was spent).

    By default it reaches back as far as a double can tell; ``max_lag`` cuts it
    after that many periods."""
    if max_lag is None and 0 <= alpha < 1:
        max_lag = math.ceil(math.log(1e-17) / math.log(alpha)) if alpha else 0
    first = Window.unboundedPreceding if max_lag is None else -max_lag
    past = F.collect_list(F.coalesce(F.col(value).cast("double"), F.lit(0.0))).over(
        Window.partitionBy(*keys).orderBy(time).rowsBetween(first, 0))
    return panel.withColumn(out or f"{value}_adstock", F.aggregate(past, F.lit(0.0), lambda so_far, x: so_far * alpha + x))


def hill(x: Column, half: Column, shape: float = 1.0) -> Column:
    """Hill saturation x^s / (x^s + k^s); 0 when x is 0 and null when k is not positive."""
    xs = F.pow(x, F.lit(shape))
    return F.when(half > 0, xs / (xs + F.pow(half, F.lit(shape))))


def logistic_saturation(x: Column, lam: float, beta: float = 1.0) -> Column:
    """β(1 − e^(−λx)) / (1 + e^(−λx)) = β·tanh(λx/2)."""
    return F.lit(beta) * F.tanh(F.lit(lam / 2.0) * x)


def seasonal_controls(panel: DataFrame, keys: list[str], time: str, period_hours: float = 24.0,
                      order: int = 2) -> DataFrame:
    """Fourier terms sin/cos(2πj·h/period), j = 1..order, of the hours since the
    epoch, and a linear ``trend`` in days since each series' first period."""
    hours = F.unix_seconds(F.col(time)) / 3600.0
    cols = {}
    for j in range(1, order + 1):
        angle = 2 * math.pi * j * hours / period_hours
        cols[f"sin_{j}"] = F.sin(angle)
        cols[f"cos_{j}"] = F.cos(angle)
    firsts = panel.groupBy(*keys).agg(F.min(time).alias("_first"))
    with_first = panel.join(firsts, keys)
    cols["trend"] = (F.unix_seconds(F.col(time)) - F.unix_seconds(F.col("_first"))) / 86400.0
    return with_first.withColumns(cols).drop("_first")


def _bounded_least_squares(xtx: np.ndarray, xty: np.ndarray, nonneg: np.ndarray, sweeps: int = 5000) -> np.ndarray:
    """min ½b'Ab − b'c with b_j ≥ 0 where ``nonneg`` is set, by cyclic coordinate
    descent (A = X'X is positive semi-definite; a tiny ridge keeps it definite)."""
    a = xtx + np.eye(len(xty)) * 1e-9 * max(np.trace(xtx), 1.0)
    b = np.zeros(len(xty))
    for _ in range(sweeps):
        moved = 0.0
        for j in range(len(b)):
            if a[j, j] <= 0:
                continue
            step = (xty[j] - a[j] @ b) / a[j, j]
            new = b[j] + step
            if nonneg[j]:
                new = max(new, 0.0)
            moved = max(moved, abs(new - b[j]))
            b[j] = new
        if moved < 1e-10 * (1.0 + np.abs(b).max()):
            break
    return b


def fit_media_mix(panel: DataFrame, keys: list[str], outcome: str, channels: list[str],
                  controls: list[str]) -> DataFrame:
    """Per group, least squares of ``outcome`` on an intercept, the controls and
    the channel features, with every channel coefficient held non-negative.
    Returns one row per (group, term) with its coefficient and the group's R²."""
    terms = ["intercept", *controls, *channels]
    x = [F.lit(1.0)] + [F.col(c).cast("double") for c in controls + channels]
    y = F.col(outcome).cast("double")
    sums = []
    for i in range(len(terms)):
        for j in range(i, len(terms)):
            sums.append(F.sum(x[i] * x[j]).alias(f"xx_{i}_{j}"))
        sums.append(F.sum(x[i] * y).alias(f"xy_{i}"))
    rows = panel.where(y.isNotNull())
    gram = rows.groupBy(*keys).agg(*sums, F.sum(y * y).alias("yy"), F.count("*").alias("n"), F.sum(y).alias("sy"))
    p = len(terms)
    nonneg = np.array([t in channels for t in terms])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, r in pdf.iterrows():
            xtx = np.zeros((p, p))
            xty = np.zeros(p)
            for i in range(p):
                xty[i] = r[f"xy_{i}"]
                for j in range(i, p):
                    xtx[i, j] = xtx[j, i] = r[f"xx_{i}_{j}"]
            b = _bounded_least_squares(xtx, xty, nonneg)
            sse = float(r["yy"] - 2 * b @ xty + b @ xtx @ b)
            sst = float(r["yy"] - r["sy"] ** 2 / r["n"])
            r2 = 1.0 - sse / sst if sst > 0 else None
            for t, coef in zip(terms, b):
                out.append({**{k: r[k] for k in keys}, "term": t, "coefficient": float(coef), "r2": r2,
                            "observations": int(r["n"])})
        cols = [*keys, "term", "coefficient", "r2", "observations"]
        return pd.DataFrame(out, columns=cols)

    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in gram.schema.fields if f.name in keys)
    schema = f"{key_schema}, term string, coefficient double, r2 double, observations bigint"
    return gram.groupBy(*keys).applyInPandas(solve, schema)


def channel_contributions(panel: DataFrame, coefficients: DataFrame, keys: list[str], outcome: str,
                          features: dict[str, str], spend: dict[str, str]) -> DataFrame:
    """Per group and channel: spend, coefficient, contribution Σ coef·feature,
    its share of the outcome, and outcome per 1,000 of spend; plus a
    ``(baseline)`` row holding the outcome the channels do not explain.
    ``features`` and ``spend`` map each channel to its columns."""
    names = list(features)
    long = panel.select(*keys, F.col(outcome).cast("double").alias("_y"), F.inline(F.array(*[
        F.struct(F.lit(n).alias("channel"), F.col(features[n]).cast("double").alias("_x"),
                 F.col(spend[n]).cast("double").alias("_spend")) for n in names])))
    per = long.groupBy(*keys, "channel").agg(F.sum("_x").alias("_xsum"), F.sum("_spend").alias("spend"))
    totals = panel.groupBy(*keys).agg(F.sum(F.col(outcome).cast("double")).alias("_total"))
    coefs = coefficients.select(*keys, F.col("term").alias("channel"), "coefficient")
    joined = per.join(coefs, [*keys, "channel"]).join(totals, keys).withColumn(
        "contribution", F.col("coefficient") * F.col("_xsum"))
    channels = joined.select(*keys, "channel", "spend", "coefficient", "contribution",
                             F.try_divide(F.col("contribution"), F.col("_total")).alias("contribution_share"),
                             F.try_divide(F.col("contribution") * 1000.0, F.col("spend")).alias("outcome_per_1k_spend"))
    explained = channels.groupBy(*keys).agg(F.sum("contribution").alias("_explained"))
    baseline = totals.join(explained, keys).select(
        *keys, F.lit("(baseline)").alias("channel"), F.lit(None).cast("double").alias("spend"),
        F.lit(None).cast("double").alias("coefficient"), (F.col("_total") - F.col("_explained")).alias("contribution"),
        F.try_divide(F.col("_total") - F.col("_explained"), F.col("_total")).alias("contribution_share"),
        F.lit(None).cast("double").alias("outcome_per_1k_spend"))
    return channels.unionByName(baseline)


def best_budget_split(panel: DataFrame, channel: str, spend: str, carried: str, half: str, effect: str) -> DataFrame:
    """The split of the whole budget over channels, in whole percents, from which the fitted model expects most.

    ``panel`` has one row per series and period with its spend, carried-over spend, half saturation and effect. A
    channel's spend, and so its carried-over spend, changes by one factor everywhere. Effects are not negative and
    saturation only flattens, so each further percent brings a channel less than the one before: the hundred most
    valuable percents of all channels are the best plan. Channels without spend get none; without any spend all
    planned values are 0."""
    own = panel.groupBy(channel).agg(F.coalesce(F.sum(spend), F.lit(0.0)).alias("spend"))
    # One row per channel, so the window over all of them is small.
    own = own.withColumn("budget", F.sum("spend").over(Window.partitionBy()))
    percent = F.explode(F.when(F.col("spend") > 0, F.sequence(F.lit(1), F.lit(100))).otherwise(F.array().cast("array<int>")))
    factors = own.select(channel, percent.alias("percent"), "spend", "budget").select(
        channel, "percent", (F.col("percent") / 100.0 * F.col("budget") / F.col("spend")).alias("factor"))
    now = own.select(channel, F.lit(0).alias("percent"), F.lit(1.0).alias("factor"))  # percent 0 keeps what is expected today
    active = panel.where(F.col(carried) > 0).select(channel, carried, half, effect)
    expected = active.join(factors.unionByName(now), channel).groupBy(channel, "percent").agg(
        F.sum(F.col(effect) * hill(F.col(carried) * F.col("factor"), F.col(half))).alias("expected"))
    curve = stored(expected, "budget-curve")
    before = F.lag("expected", 1, 0.0).over(Window.partitionBy(channel).orderBy("percent"))
    gains = curve.where("percent > 0").withColumn("gain", F.col("expected") - before)
    plan = gains.orderBy(F.col("gain").desc(), "percent", channel).limit(100).groupBy(channel).agg(F.count("*").cast("int").alias("percent"))
    today = curve.where("percent = 0").select(channel, F.col("expected").alias("today"))
    out = own.join(today, channel, "left").join(plan.join(curve, [channel, "percent"]), channel, "left")
    share = F.coalesce("percent", F.lit(0))
    return out.select(channel, "spend", F.coalesce("today", F.lit(0.0)).alias("sessions"), share.alias("planned_percent"),
                      (share / 100.0 * F.col("budget")).alias("planned_spend"), F.coalesce("expected", F.lit(0.0)).alias("planned_sessions"))
