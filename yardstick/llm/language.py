"""Language identification with string kernels.

Two texts are as alike as the share of character n-grams (all lengths up to three) that both have.
A Nystroem map over a few landmark texts turns that kernel into features, on which one ridge
regression per language is fitted; texts are scored in batches by matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardstick.llm.grams import GramTable, char_grams
from yardstick.llm.storage import hash_share, labelled_sample, small_batches, store

ORDERS, BITS = (1, 3), 20
UNKNOWN = "und"


@dataclass
class LandmarkKernel:
    """``grams``: hashes of all n-grams of the landmarks; ``has``: whether each landmark has each of them."""

    grams: np.ndarray
    has: np.ndarray

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k in ("grams", "has")}

    @cached_property
    def table(self) -> GramTable:
        return GramTable(self.grams, ORDERS, BITS)

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.sqrt(np.maximum(self.has.sum(axis=0), 1)).astype(np.float32)

    def compare(self, texts: list[str], cells: int = 1 << 20) -> np.ndarray:
        """Normalised kernel of every text with every landmark, ``cells`` n-grams of texts at a time."""
        out = np.zeros((len(texts), self.has.shape[1]), np.float32)
        batch = max(1, cells // max(1, len(self.grams)))
        for at in range(0, len(texts), batch):
            part = [self.table.present(t) for t in texts[at:at + batch]]
            used = np.unique(np.concatenate(part))
            rows = np.zeros((len(part), len(used)), np.float32)
            for row, found in zip(rows, part, strict=True):
                row[np.searchsorted(used, found)] = 1 / np.sqrt(max(len(found), 1))
            out[at:at + batch] = rows @ self.has[used].astype(np.float32) / self.sizes
        return out

    def among(self, step: int = 1 << 16) -> np.ndarray:
        """Normalised kernel of the landmarks with each other."""
        parts = (self.has[at:at + step].astype(np.float32) for at in range(0, len(self.has), step))
        return sum((p.T @ p).astype(float) for p in parts) / np.outer(self.sizes, self.sizes)


@dataclass
class LanguageModel:
    languages: list[str]
    kernel: LandmarkKernel | None
    weights: np.ndarray | None

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of each text; ``und`` and 0 where there is no letter."""
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if known and self.languages:
            if self.kernel is None:
                fits = np.ones((len(known), 1))
            else:
                fits = self.kernel.compare([texts[i] for i in known]) @ self.weights
            for i, best, fit in zip(known, fits.argmax(axis=1), fits.max(axis=1), strict=True):
                names[i], scores[i] = self.languages[best], min(1.0, max(0.0, (1 + float(fit)) / 2))
        return names, scores


def fit_language(rows: DataFrame, key: str, text: str, language: str, per_language: int = 1500,
                 landmarks: int = 200, ridge: float = 1e-3, seed: int = 7) -> LanguageModel:
    """Fit on at most about ``per_language`` rows of each language, chosen by a hash of ``key``.

    About ``landmarks`` of them, equally many of each language and one at least, serve as landmarks,
    and all their n-grams count in the kernel, so that no script is left out. Rows without language or
    without a letter are left out. With one language every text with a letter gets it; with none,
    every text gets ``und``."""
    small_batches(rows.sparkSession)
    rows = rows.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("language"))
    sample, totals = labelled_sample(rows.where(F.col("text").rlike(r"\p{L}")), "key", "language", per_language, seed)
    languages = sorted(totals)
    if len(languages) < 2:
        return LanguageModel(languages, None, None)
    sample = store(sample, "language-sample")
    kernel = _choose_landmarks(sample, max(1, landmarks // len(languages)))
    shared = rows.sparkSession.sparkContext.broadcast(kernel)  # a byte for each n-gram and landmark

    @F.arrow_udf("array<float>")
    def compare(texts: pa.Array) -> pa.Array:
        return pa.array(list(shared.value.compare(texts.to_pylist())), pa.list_(pa.float32()))

    found = sample.select("language", compare("text").alias("near")).toPandas()  # bounded by the sample
    near = np.stack(found.near).astype(float)
    values, vectors = np.linalg.eigh(kernel.among())
    strong = values > 1e-6 * values.max()
    root = vectors[:, strong] / np.sqrt(values[strong])
    mapped = near @ root
    answers = np.where(found.language.to_numpy()[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    gram = mapped.T @ mapped + ridge * len(mapped) * np.eye(mapped.shape[1])
    weights = root @ np.linalg.solve(gram, mapped.T @ answers)
    return LanguageModel(languages, kernel, weights.astype(np.float32))


def predict_language(rows: DataFrame, model: LanguageModel, text: str) -> Column:
    """A struct (``language``, ``score``) for the whole text in column ``text`` of ``rows``."""
    shared = rows.sparkSession.sparkContext.broadcast(model)  # a byte for each n-gram and landmark

    @F.arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = shared.value.predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["language", "score"])

    return predict(F.col(text))


def _choose_landmarks(sample: DataFrame, each: int) -> LandmarkKernel:
    """A kernel with ``each`` texts of every language (all, where there are fewer) as landmarks."""
    draw = hash_share(F.struct("key", "text"), 3)
    drawn = sample.groupBy("language").agg(F.sort_array(F.collect_set(draw)).alias("draws"))  # bounded by the sample
    last = drawn.select("language", F.get("draws", F.least(F.size("draws"), F.lit(each)) - 1)).collect()
    limits = F.create_map(*[F.lit(x) for row in last for x in row])

    @F.arrow_udf("array<int>")
    def distinct(texts: pa.Array) -> pa.Array:
        return pa.array([np.unique(np.concatenate(char_grams(t, ORDERS, BITS))).astype(np.int32)
                         for t in texts.to_pylist()], pa.list_(pa.int32()))

    chosen = sample.where(draw <= limits[F.col("language")]).select("text").distinct()
    sets = [np.array(r[0], np.int64) for r in chosen.select(distinct("text")).collect()]
    grams = np.unique(np.concatenate(sets))
    return LandmarkKernel(grams, np.stack([np.isin(grams, s) for s in sets], axis=1))
