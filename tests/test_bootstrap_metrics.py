"""Bootstrap replicates from one sorted pass against the same draws added up row by row."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from yardstick.functions.resample import poisson_hashes, unit_counts


def test_draws_average_one(spark):
    hashes = spark.range(2000).select(poisson_hashes(1, "id", 10).alias("h")).agg(F.flatten(F.collect_list("h"))).first()[0]
    counts = unit_counts(np.array(hashes))
    assert counts.mean() == pytest.approx(1, abs=0.03) and counts.var() == pytest.approx(1, abs=0.05)
