import os

import numpy as np
import pandas as pd
import pytest
from conftest import assert_same, duck
from yardstick.plans import devices

SQL = [
    (devices.ingest_device_sessions, devices.INGEST_DEVICE_SESSIONS_SQL),
    (devices.buffering_ratio, devices.BUFFERING_RATIO_SQL),
    (devices.device_error_rates, devices.DEVICE_ERROR_RATES_SQL),
    (devices.firmware_bytes_concentration, devices.FIRMWARE_BYTES_CONCENTRATION_SQL),
]


@pytest.mark.parametrize("job,sql", SQL, ids=[j.__name__ for j, _ in SQL])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, base), sql, base)


def test_latency_interval_is_that_of_resampling(spark, medium):
    s = duck(medium).execute("SELECT region, cdn, request_latency_ms AS y FROM device_sessions").fetchdf()
    rng = np.random.default_rng(1)
    for r in devices.device_latency_bootstrap(spark, medium).collect():
        a, b = (s[(s.region == r.region) & (s.cdn == cdn)].y.to_numpy() for cdn in ("edge-a", "edge-b"))
        draws = [[rng.choice(x, len(x)).mean() for _ in range(20_000)] for x in (a, b)]
        low, high = np.quantile(np.subtract(*draws), [0.025, 0.975])
        assert np.isclose(r["diff"], a.mean() - b.mean())
        assert max(abs(r.ci_low - low), abs(r.ci_high - high)) < 0.02 * (high - low)
