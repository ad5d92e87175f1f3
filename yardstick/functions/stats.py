"""Statistical column expressions.

Closed forms that Spark can evaluate natively stay JVM-side.  Tail
probabilities need special functions that Spark lacks; those are Arrow
(pandas) UDFs and are only ever applied to aggregated rows, one per test,
never to fact rows.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yardstick.functions import distributions as D

Z975 = 1.959964  # two-sided 95% normal quantile, as used in the reports
Z80 = 0.841621   # one-sided 80% power quantile


def z_quantile(p: float) -> float:
    return NormalDist().inv_cdf(p)


def _nan_to_null(s: pd.Series) -> pd.Series:
    return s.astype("float64")


def _udf(fn, n_args):
    vec = D.vectorise(fn)

    @F.pandas_udf(T.DoubleType())
    def _apply(*cols: pd.Series) -> pd.Series:
        return pd.Series(vec(*[c.astype("float64").to_numpy() for c in cols]))

    def call(*cols):
        assert len(cols) == n_args
        value = _apply(*[F.col(c) if isinstance(c, str) else c for c in cols])
        return F.when(F.isnan(value), F.lit(None).cast("double")).otherwise(value)

    return call


norm_sf = _udf(D.norm_sf, 1)
norm_cdf = _udf(D.norm_cdf, 1)
t_two_sided_p = _udf(D.t_sf_two_sided, 2)
t_ppf = _udf(D.t_ppf, 2)
chi2_sf = _udf(D.chi2_sf, 2)
f_sf = _udf(D.f_sf, 3)
kolmogorov_sf = _udf(D.kolmogorov_sf, 1)
tukey_sf = _udf(D.tukey_sf, 3)
tukey_ppf = _udf(D.tukey_ppf, 3)


def normal_two_sided_p(z: Column) -> Column:
    return 2.0 * norm_sf(F.abs(z))


def wilson_interval(successes: Column, trials: Column, z: float = Z975) -> tuple[Column, Column]:
    """Wilson score interval for a binomial rate; (0, 0) when there are no trials."""
    n = trials.cast("double")
    p = successes.cast("double") / n
    z2 = z * z
    centre = p + z2 / (2.0 * n)
    half = z * F.sqrt(p * (1.0 - p) / n + z2 / (4.0 * n * n))
    denom = 1.0 + z2 / n
    low = F.when(n > 0, (centre - half) / denom).otherwise(F.lit(0.0))
    high = F.when(n > 0, (centre + half) / denom).otherwise(F.lit(0.0))
    return low, high


def safe_div(num: Column, den: Column) -> Column:
    """num / den, null on a zero or null denominator (never raises under ANSI)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def zero_div(num: Column, den: Column) -> Column:
    """num / den, 0 on an empty denominator (classification-metric convention)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


LN2 = math.log(2.0)
