"""The bootstrap distribution of a difference of means from its moments, without drawing samples.

The mean of n draws with replacement has known second, third and fourth cumulants; the normal
distribution corrected for these gives quantiles and tail shares that differ from those of endless
resampling by terms of order n^-1.5. One aggregate over the rows is all the work.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from yardstick.functions.stats import norm_sf


def moments(value: Column, name: str) -> list[Column]:
    """Aggregates of the non-null values that ``mean_cumulants`` needs."""
    return [F.count(value).cast("double").alias(f"{name}_n"), F.var_pop(value).alias(f"{name}_var"),
            F.skewness(value).alias(f"{name}_skew"), F.kurtosis(value).alias(f"{name}_kurt")]


def mean_cumulants(name: str, draws: Column | None = None) -> tuple[Column, Column, Column]:
    """Second to fourth cumulants of the mean of ``draws`` (by default as many as there are rows) values."""
    n, var = F.col(f"{name}_n") if draws is None else draws, F.col(f"{name}_var")
    skew, kurt = (F.coalesce(F.nanvl(F.col(f"{name}_{m}"), F.lit(0.0)), F.lit(0.0)) for m in ("skew", "kurt"))
    return F.try_divide(var, n), F.try_divide(skew * F.pow(var, 1.5), n * n), F.try_divide(kurt * var * var, n * n * n)


def difference(a: tuple, b: tuple) -> tuple[Column, Column, Column]:
    """Spread, skewness and excess kurtosis of the difference of two independent quantities."""
    k2, k3, k4 = a[0] + b[0], a[1] - b[1], a[2] + b[2]
    return F.sqrt(k2), F.coalesce(F.try_divide(k3, F.pow(k2, 1.5)), F.lit(0.0)), F.coalesce(F.try_divide(k4, k2 * k2), F.lit(0.0))


def offset_quantile(z: float, spread: Column, skew: Column, kurt: Column) -> Column:
    """Distance from the mean of the quantile that lies ``z`` deviations away in a normal distribution."""
    return spread * (z + skew * ((z * z - 1) / 6) + kurt * ((z ** 3 - 3 * z) / 24) - skew * skew * ((2 * z ** 3 - 5 * z) / 36))


def two_sided_share(distance: Column, spread: Column, skew: Column, kurt: Column) -> Column:
    """Share of draws at least ``distance`` from the mean on either side; 1 for no distance."""
    z = F.try_divide(F.abs(distance), spread)
    density = F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
    more = kurt * (F.pow(z, 3) - 3 * z) / 24 + skew * skew * (F.pow(z, 5) - 10 * F.pow(z, 3) + 15 * z) / 72
    share = F.least(F.lit(1.0), F.greatest(F.lit(0.0), 2 * norm_sf(z) + 2 * density * more))
    return F.when(distance == 0, 1.0).when(spread > 0, share).otherwise(F.when(distance.isNotNull(), 0.0))
