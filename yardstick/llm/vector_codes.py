"""Compress vectors to short codes (product quantisation) in exact whole-number arithmetic.

Every vector is cut into equal parts, and each part is replaced by the number of the nearest entry
in that part's codebook. All distances are whole numbers: matrix products run in floating point on
limbs, small enough for every product to be exact, and are put together as 64-bit integers. Results
therefore don't depend on the machine, the partitions or the order of rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardstick.llm.storage import small_batches, store

EXACT_BITS = 53  # whole numbers of up to so many bits are exact in a float64


def split_limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Float64 arrays, lowest limb first; ``values`` is the sum of limb k times ``2**(bits * k)``.

    All limbs but the last lie in [0, 2**bits), the last one (which has the sign) in [-2**bits, 2**bits)."""
    limbs = []
    while values.size and (values.min() < -(1 << bits) or values.max() >= 1 << bits):
        limbs.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*limbs, values.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The int64 matrix product ``a @ b.T``, exact wherever the true value fits in 64 bits."""
    bits = (EXACT_BITS - a.shape[1].bit_length()) // 2
    out = np.zeros((len(a), len(b)), np.int64)
    others = split_limbs(b, bits)
    for i, own in enumerate(split_limbs(a, bits)):
        for j, other in enumerate(others):
            out += (own @ other.T).astype(np.int64) << (bits * (i + j))
    return out


def nearest_entries(part: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``part``, the first of the nearest rows of ``book`` and the squared distance to it."""
    distances = (part * part).sum(axis=1)[:, None] - 2 * exact_products(part, book) + (book * book).sum(axis=1)
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(part)), best]


@dataclass
class VectorCodes:
    """``rows``: all given columns but the vector, with ``code`` (an entry number per part) and ``error``
    (squared distance to the entries) in place of any columns of these names. ``codebooks``: whole
    numbers by part, entry and position."""

    rows: DataFrame
    codebooks: np.ndarray

    def checksum(self) -> str:
        """SHA-256 of all codebook numbers, comma-joined in their order."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def _parts(column: pa.Array, codebooks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors of a batch part by part, each with its codebook."""
    count, _, width = codebooks.shape
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, count, width)
    for place, book in enumerate(codebooks):
        yield np.ascontiguousarray(values[:, place]), book


def _improved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry replaced by the mean (rounded down) of the parts nearest to it, if there are any.

    Each task adds up its own rows, so that only one row per number of the codebooks and task is shuffled."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            for place, (part, book) in enumerate(_parts(batch.column(0), codebooks)):
                best = nearest_entries(part, book)[0]
                for entry in np.unique(best):
                    own = part[best == entry]
                    sums[place, entry] += own.sum(axis=0)
                    counts[place, entry] += len(own)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel()), pa.array(counts.ravel())],
                                         ["at", "total", "members"])

    found = vectors.select("vector").mapInArrow(add_up, "at long, total long, members long")
    better = codebooks.copy().ravel()
    wide = F.col("total").cast("decimal(38,0)")
    for at, total, members in found.groupBy("at").agg(F.sum(wide), F.sum("members")).collect():  # one row per number
        if members:
            better[at] = int(total) // members
    return better.reshape(codebooks.shape)


def encode_vectors(rows: DataFrame, key: str, vector: str, parts: int = 8, entries: int = 16, rounds: int = 6,
                   scale: int = 4096) -> VectorCodes:
    """Codes of all vectors, with codebooks learned from all of them.

    Components are multiplied by ``scale`` and rounded down. The codebooks start as the vectors with the
    smallest keys (null keys last, equal keys by vector) and improve in ``rounds`` passes; of equally near
    entries the first one counts. Repeated rows each count and each get their code.

    Left out are vectors that are null or hold a null or non-finite component, those that cannot be cut into
    equal parts or differ in length from the first that can, and those with a component so large that squared
    distances might not fit in 64 bits (over 46,000 in 64 dimensions with the standard ``scale``). Without
    usable vectors the result is empty."""
    small_batches(rows.sparkSession, 8192)
    others = [c for c in rows.columns if c not in (vector, "code", "error")]
    taken = rows.select(F.struct(*others).alias("row"), F.col(key).alias("key"), F.col(vector).alias("given"))
    usable = F.forall("given", lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale < 1 << 30))
    whole = F.transform("given", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    vectors = store(taken.where(usable & (F.size("given") > 0) & (F.size("given") % parts == 0))
                    .select("row", "key", whole.alias("vector")), "whole-vectors")
    order = [F.asc_nulls_last("key"), F.col("vector")]
    first = vectors.select("vector").orderBy(*order).limit(1).collect()
    if first:
        size = len(first[0][0])
        limit = math.isqrt((1 << 61) // size)
        vectors = vectors.where((F.size("vector") == size) & F.forall("vector", lambda x: F.abs(x) < limit))
    start = np.array([r[0] for r in vectors.select("vector").orderBy(*order).limit(entries).collect()], np.int64)
    codebooks = start.reshape(len(start), parts, -1).transpose(1, 0, 2).copy() if len(start) else np.zeros((parts, 0, 0), np.int64)
    for _ in range(rounds if first else 0):
        codebooks = _improved(vectors, codebooks)
    if not len(start):
        parts_of = F.lit(None).cast("struct<code: array<int>, error: bigint>")
        return VectorCodes(vectors.select("row", parts_of.alias("found")).select("row.*", "found.code", "found.error"), codebooks)

    @F.arrow_udf("code array<int>, error long")
    def encode(column: pa.Array) -> pa.Array:
        found = [nearest_entries(part, book) for part, book in _parts(column, codebooks)]
        codes = np.stack([best for best, _ in found], axis=1).astype(np.int32)
        lists = pa.ListArray.from_arrays(np.arange(len(codes) + 1, dtype=np.int32) * parts, codes.ravel())
        return pa.StructArray.from_arrays([lists, pa.array(sum(d for _, d in found))], ["code", "error"])

    coded = vectors.select("row", encode("vector").alias("found"))
    return VectorCodes(coded.select("row.*", "found.code", "found.error"), codebooks)
