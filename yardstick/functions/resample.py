"""Repeatable resampling weights for bootstrap replicates.

Fixed-size resampling with replacement is replaced by Poisson weights
(the Poisson bootstrap): in replicate r each row carries a count drawn from
Poisson(λ), where λ = (resample size) / (rows it is drawn from).  Draws
come from a hash of (seed, row key, replicate), not from ``rand()``, so the
result does not depend on partitioning, the number of executors or task
retries: a lost executor recomputes exactly the same weights.

Poisson draws are made with NumPy inside ``mapInPandas``: each input row
gets its own generator seeded by a 64-bit hash of (seed, group, row key),
and each task returns only per-(group, replicate) partial sums, which Spark
then adds up by key.  Rows with equal values may be merged first: a sum of independent
Poisson(λ) counts over c rows is Poisson(c·λ), so a value histogram gives
the same replicate distribution with far fewer rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MASK = (1 << 53) - 1
_SCALE = float(1 << 53)
_SMALL_MEAN = 12.0
_TERMS = 40


def uniform(seed: int, *keys: Column | str) -> Column:
    """A uniform in (0, 1) from a 64-bit hash of the seed and the keys."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(seed), *cols)
    return (h.bitwiseAND(F.lit(_MASK)).cast("double") + 0.5) / _SCALE


def normal(seed: int, *keys: Column | str) -> Column:
    """A standard normal from two hash uniforms (Box-Muller)."""
    u1 = uniform(seed, *keys, F.lit("n1"))
    u2 = uniform(seed, *keys, F.lit("n2"))
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def replicate_ids(n: int) -> Column:
    return F.explode(F.sequence(F.lit(1), F.lit(n)))


def replicate_sums(df: DataFrame, by: list[str], row_key: list[str], draws: dict[str, tuple[str, str]],
                   replicates: int, seed: int, centre: str | None = None) -> DataFrame:
    """Per (group, replicate) Poisson-weighted sums.

    ``draws`` maps an output name to (mean column, value column): in every
    replicate each row draws a count w ~ Poisson(mean).  The output has, per
    name, ``<name>_w`` = Σw, ``<name>_s1`` = Σw·(y − c) and ``<name>_s2`` =
    Σw·(y − c)², where c is the ``centre`` column (0 if None), which keeps the
    variance arithmetic stable.  Work per task is rows × replicates NumPy
    draws; only replicates × groups rows leave each task.
    """
    import numpy as np
    import pandas as pd
    from pyspark.sql import types as T

    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in by], *[F.col(c) for c in row_key])
    cols = [*by, "_seed"]
    src = df.select(*[F.col(c) for c in by], h.alias("_seed"),
                    *[F.col(m).cast("double").alias(f"_m_{k}") for k, (m, _) in draws.items()],
                    *[F.col(v).cast("double").alias(f"_y_{k}") for k, (_, v) in draws.items()],
                    (F.col(centre).cast("double") if centre else F.lit(0.0)).alias("_c"))
    out_fields = [df.schema[c] for c in by] + [T.StructField("r", T.IntegerType())]
    for k in draws:
        out_fields += [T.StructField(f"{k}_{x}", T.DoubleType()) for x in ("w", "s1", "s2")]
    schema = T.StructType(out_fields)
    names = list(draws)
    chunk = 256

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            for key, g in pdf.groupby(by, dropna=False, sort=False) if by else [((), pdf)]:
                key = key if isinstance(key, tuple) else (key,)
                acc = {k: np.zeros((3, replicates)) for k in names}
                seeds = g["_seed"].to_numpy()
                for start in range(0, len(g), chunk):
                    part = g.iloc[start:start + chunk]
                    rngs = [np.random.default_rng(int(s) & 0x7FFFFFFFFFFFFFFF) for s in seeds[start:start + chunk]]
                    c = part["_c"].to_numpy()
                    for k in names:
                        lam = np.nan_to_num(part[f"_m_{k}"].to_numpy(), nan=0.0)
                        w = np.stack([rng.poisson(l, replicates) for rng, l in zip(rngs, lam)]).astype("float64")
                        d = np.nan_to_num(part[f"_y_{k}"].to_numpy() - c)
                        acc[k][0] += w.sum(axis=0)
                        acc[k][1] += d @ w
                        acc[k][2] += (d * d) @ w
                data = {col: [v] * replicates for col, v in zip(by, key)}
                data["r"] = np.arange(1, replicates + 1, dtype="int32")
                for k in names:
                    data[f"{k}_w"], data[f"{k}_s1"], data[f"{k}_s2"] = acc[k]
                yield pd.DataFrame(data)

    partial = src.mapInPandas(run, schema)
    sums = [F.sum(f"{k}_{x}").alias(f"{k}_{x}") for k in names for x in ("w", "s1", "s2")]
    return partial.groupBy(*by, "r").agg(*sums)


def weighted_mean_var(prefix: str) -> tuple[Column, Column, Column]:
    """(n, mean offset from the centre, sample variance) from replicate sums."""
    n, s1, s2 = F.col(f"{prefix}_w"), F.col(f"{prefix}_s1"), F.col(f"{prefix}_s2")
    mean = F.try_divide(s1, n)
    var = F.try_divide(s2 - n * mean * mean, n - 1)
    return n, mean, var


# Poisson(1) cumulative probabilities P(X ≤ j); a uniform above P(X ≤ j) means the draw exceeds j.
# No double below 1 lies above the last one, so every possible draw is covered.
_POISSON1_CDF = []
_p = math.exp(-1.0)
_c = 0.0
for _j in range(20):
    _c += _p
    _POISSON1_CDF.append(_c)
    _p /= (_j + 1)


def poisson_hashes(seed: int, key: str, replicates: int) -> Column:
    """One hash of (seed, key, replicate) for each replicate from 1 on, as ``unit_counts`` takes them."""
    return F.array(*[F.xxhash64(F.lit(seed), F.col(key), F.lit(r)) for r in range(1, replicates + 1)])


def unit_counts(hashes):
    """A Poisson(1) count from each hash of a NumPy array: the number of cumulative probabilities that its uniform exceeds."""
    import numpy as np

    return np.searchsorted(_POISSON1_CDF, ((hashes & _MASK) + 0.5) / _SCALE, side="left").astype("float64")
