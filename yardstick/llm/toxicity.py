"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram's presence is scaled by its naive Bayes log-count ratio between toxic and clean
training texts; a logistic regression over the scaled features gives the score.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardstick.llm.grams import GramTable, char_grams
from yardstick.llm.storage import labelled_sample, small_batches, store

ORDERS, BITS = (3, 6), 22


@dataclass
class ToxicityModel:
    """``grams``: hashes of the n-grams used; ``weights``: ratio times coefficient of each."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "table"}

    @cached_property
    def table(self) -> GramTable:
        return GramTable(self.grams, ORDERS, BITS)

    def score(self, text: str | None) -> float:
        margin = self.bias + float(self.weights[self.table.present(text or "")].sum())
        return float(1 / (1 + np.exp(-np.clip(margin, -50, 50))))


def fit_toxicity(documents: DataFrame, labels: DataFrame, key: str, text: str, label: str, per_label: int = 10_000,
                 features: int = 3000, penalty: float = 1.0, seed: int = 11) -> ToxicityModel:
    """Fit on the texts of at most about ``per_label`` keys of each class in ``labels``, chosen by a hash.

    ``label`` is 1 for toxic, 0 for clean; rows with a null label are left out and null texts
    count as empty. The ``features`` n-grams whose document shares differ most between the classes
    are used. With only one class (or none) every text gets that class's label (or 0) as score."""
    small_batches(documents.sparkSession)
    labels = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    chosen, totals = labelled_sample(labels, "key", "label", per_label, seed)
    if len(totals) < 2:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 50.0 if 1 in totals else -50.0)
    texts = documents.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    sample = store(texts.join(F.broadcast(chosen), "key").select("text", "label"), "toxicity-sample")  # 2 x per_label keys
    sizes = {r[0]: r[1] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not (toxic and clean):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 50.0 if toxic else -50.0)
    grams, ratios = _informative_grams(sample, toxic, clean, features)
    table = GramTable(grams, ORDERS, BITS)

    @F.arrow_udf("array<int>")
    def present(texts: pa.Array) -> pa.Array:
        return pa.array([table.present(t) for t in texts.to_pylist()], pa.list_(pa.int32()))

    found = sample.select("label", present("text").alias("found")).toPandas()  # bounded by the sample
    labels = found.label.to_numpy(float)
    weight = np.where(labels == 1, totals[1] / max(toxic, 1), totals[0] / max(clean, 1))
    coefficients, bias = _fit_logistic(list(found.found), labels, weight / weight.mean(), ratios, penalty)
    return ToxicityModel(grams, ratios * coefficients, bias)


def toxicity_score(model: ToxicityModel, text: str) -> Column:
    """Score (0 to 1) of the whole text in column ``text``; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t) for t in texts.to_pylist()], pa.float64())

    return score(F.col(text))


def _informative_grams(sample: DataFrame, toxic: int, clean: int, features: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and log-count ratios of the n-grams that tell the classes apart best."""

    def count(batches):
        counts = np.zeros((2, 1 << BITS), np.int32)
        for batch in batches:
            for text, label in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts[label][np.concatenate(char_grams(text, ORDERS, BITS) or [np.zeros(0, int)])] += 1
        known = np.flatnonzero(counts[0] + counts[1])
        for at in range(0, len(known), 100_000):
            part = known[at:at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), *(pa.array(counts[k][part]) for k in (0, 1))],
                                             names=["gram", "clean", "toxic"])

    counts = (sample.select("text", "label").coalesce(4).mapInArrow(count, "gram long, clean int, toxic int")
              .groupBy("gram").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    share = (F.col("clean") + F.col("toxic")) / float(toxic + clean)
    spread = F.sqrt(share * (1 - share) * (1 / toxic + 1 / clean) + 1e-9)
    lead = F.abs(F.col("toxic") / float(toxic) - F.col("clean") / float(clean)) / spread
    best = counts.orderBy(lead.desc(), "gram").limit(features).toPandas()
    ratio = np.log((best.toxic + 1) / (toxic + 2)) - np.log((best.clean + 1) / (clean + 2))
    return best.gram.to_numpy(np.int64), ratio.to_numpy(float)


def _fit_logistic(found: list, labels: np.ndarray, weight: np.ndarray, scale: np.ndarray,
                  penalty: float, steps: int = 100) -> tuple[np.ndarray, float]:
    """Ridge logistic regression on sparse rows by limited-memory BFGS; returns (coefficients, bias)."""
    row = np.repeat(np.arange(len(found)), [len(f) for f in found])
    column = np.concatenate([np.asarray(f, np.int64) for f in found])
    value, size, n = scale[column], len(scale), len(labels)

    def loss(x):
        margin = np.bincount(row, value * x[column], n) + x[-1]
        off = weight * (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - labels)
        total = (weight * (np.logaddexp(0, margin) - labels * margin)).sum() + penalty / 2 * (x[:-1] ** 2).sum()
        return total, np.append(np.bincount(column, value * off[row], size) + penalty * x[:-1], off.sum())

    x, pairs = np.zeros(size + 1), []
    now, slope = loss(x)
    for _ in range(steps):
        step, kept = slope.copy(), []
        for s, y in reversed(pairs):
            kept.append(a := (s @ step) / (s @ y))
            step -= a * y
        if pairs:
            step *= (pairs[-1][0] @ pairs[-1][1]) / (pairs[-1][1] @ pairs[-1][1])
        else:
            step /= max(1.0, np.linalg.norm(step))
        for (s, y), a in zip(pairs, reversed(kept), strict=True):
            step += s * (a - (y @ step) / (s @ y))
        rate = 1.0
        while (new := loss(x - rate * step))[0] > now - 1e-4 * rate * (slope @ step) and rate > 1e-6:
            rate /= 2
        moved, turned = -rate * step, new[1] - slope
        x, done = x + moved, now - new[0] < 1e-6 * abs(now)
        now, slope = new
        if moved @ turned > 1e-12:
            pairs = [*pairs[-9:], (moved, turned)]
        if done:
            break
    return x[:-1], float(x[-1])
