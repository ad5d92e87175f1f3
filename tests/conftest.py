import math
import os

import duckdb
import pytest

from yardstick.session import build_session, checkpoint_dir

TABLES = ["web_events", "web_users", "experiments", "assignments", "search_telemetry",
          "loan_applications", "macro_series", "score_log", "outcome_log", "tv_airings",
          "tv_traffic", "device_sessions", "campaign_traffic"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app="yardstick-tests")
    checkpoint_dir(session)
    yield session


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    try:
        import pandas as pd
        if v is pd.NA or v is pd.NaT:
            return None
    except Exception:
        pass
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df, cols=None):
    pdf = df.toPandas() if hasattr(df, "toPandas") else df
    cols = cols or list(pdf.columns)
    out = []
    for rec in pdf[cols].itertuples(index=False):
        out.append(tuple(_norm(None if (isinstance(x, float) and math.isnan(x)) else
                               (x.item() if hasattr(x, "item") else x)) for x in rec))
    return out


def assert_same(spark_df, sql: str, base: str, rel=1e-6):
    """Compare a Spark result with DuckDB running ``sql`` over the same files (order-free)."""
    got = spark_df.toPandas()
    want = duck(base).execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    key = lambda r: tuple((x is None, str(x)) for x in r)
    g = sorted(rows_of(got), key=key)
    w = sorted(rows_of(want), key=key)
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (a, b)
            else:
                assert _same_scalar(x, y), (a, b)


def _same_scalar(x, y):
    if x is None or y is None:
        return x is None and y is None
    if hasattr(x, "date") and not hasattr(y, "date"):
        return False
    try:
        import pandas as pd
        if isinstance(x, pd.Timestamp) or isinstance(y, pd.Timestamp):
            return pd.Timestamp(x).tz_localize(None) == pd.Timestamp(y).tz_localize(None)
    except Exception:
        pass
    if isinstance(x, (int, float)) and isinstance(y, (int, float)):
        return math.isclose(float(x), float(y), rel_tol=1e-6, abs_tol=1e-6)
    return str(x) == str(y)
