import os

import numpy as np
import pytest
from conftest import assert_same
from yardstick.plans import web

SQL = [
    (web.web_quality_report, web.WEB_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", SQL, ids=[j.__name__ for j, _ in SQL])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, base), sql, base)


ARMS_SQL = """
WITH v AS (SELECT a.* FROM assignments a JOIN experiments e USING (experiment_id) WHERE list_contains(e.variants, a.variant)),
f AS (SELECT user_pseudo_id, experiment_id, arg_min(variant, (assignment_date, variant)) AS variant,
             MIN(assignment_date) AS assignment_date FROM v GROUP BY 1, 2),
p AS (SELECT user_pseudo_id, CAST(make_timestamp(event_timestamp) AS DATE) AS day,
             SUM(coalesce(ecommerce.purchase_revenue_in_usd, 0)) AS rev
      FROM (SELECT DISTINCT * FROM web_events WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL) GROUP BY 1, 2),
u AS (SELECT f.experiment_id, f.variant, f.user_pseudo_id, COUNT(p.day) > 0 AS conv, coalesce(SUM(p.rev), 0) AS rev
      FROM f JOIN experiments e USING (experiment_id)
      LEFT JOIN p ON p.user_pseudo_id = f.user_pseudo_id AND p.day BETWEEN f.assignment_date AND e.end_date
      GROUP BY 1, 2, 3)
SELECT experiment_id, variant, COUNT(*) AS users, COUNT(*) FILTER (WHERE conv) AS conversions, AVG(rev) AS rpu
FROM u GROUP BY 1, 2
"""


def test_proportion_test_known_answer(spark):
    import pandas as pd
    from pyspark.sql import functions as F
    from yardstick.operators.experiments import proportion_test, two_proportion_columns
    df = spark.createDataFrame(pd.DataFrame({"na": [1000], "xa": [100], "nb": [1000], "xb": [200]}))
    out = proportion_test(df.withColumns(two_proportion_columns(F.col("na"), F.col("xa"), F.col("nb"), F.col("xb")))).collect()[0]
    assert abs(out.chi_square - 39.2157) < 1e-3 and abs(out.cohens_h - 0.2838) < 1e-3
    assert out.p_value < 0.001 and out.power > 0.99


def test_price_test_pooled_z(spark):
    import math

    from yardstick.operators.experiments import price_test

    # Made-up visitors: segment, arm, converted, revenue (null revenue counts as 0).
    rows = [("s", "c", i < 30, 10.0 if i < 30 else None) for i in range(200)] + \
           [("s", "t", i < 15, 20.0 if i < 15 else 0.0) for i in range(150)] + \
           [("s", "other", True, 99.0), ("empty", "c", False, 0.0)]
    df = spark.createDataFrame(rows, "seg string, arm string, conv boolean, rev double")
    got = {r.seg: r for r in price_test(df, ["seg"], "arm", "conv", "rev", "c", "t").collect()}
    r = got["s"]
    pc, pt, p = 30 / 200, 15 / 150, 45 / 350
    z = (pc - pt) / math.sqrt(p * (1 - p) * (1 / 200 + 1 / 150))
    assert (r.control_visitors, r.test_visitors) == (200, 150)
    assert math.isclose(r.z, z, rel_tol=1e-12) and math.isclose(r.p_value, math.erfc(abs(z) / math.sqrt(2)), rel_tol=1e-6)
    assert math.isclose(r.control_revenue_per_visitor, 300 / 200) and math.isclose(r.test_revenue_per_visitor, 2.0)
    assert got["empty"].z is None and got["empty"].test_rate is None
