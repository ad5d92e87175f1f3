import pytest
from conftest import assert_same

from yardstick.plans import web

ORACLES = [
    (web.cohort_retention, web.COHORT_RETENTION_SQL),
    (web.active_users, web.ACTIVE_USERS_SQL),
    (web.stickiness, web.STICKINESS_SQL),
    (web.retention_curve_by_source, web.RETENTION_CURVE_BY_SOURCE_SQL),
    (web.conversion_funnel, web.CONVERSION_FUNNEL_SQL),
    (web.time_to_first_purchase, web.TIME_TO_FIRST_PURCHASE_SQL),
    (web.feature_adoption, web.FEATURE_ADOPTION_SQL),
    (web.weekly_kpis, web.WEEKLY_KPIS_SQL),
    (web.channel_scorecard, web.CHANNEL_SCORECARD_SQL),
    (web.user_profiles, web.USER_PROFILES_SQL),
    (web.user_behaviour_features, web.USER_BEHAVIOUR_FEATURES_SQL),
    (web.headline_kpis, web.HEADLINE_KPIS_SQL),
    (web.category_mix_by_source, web.CATEGORY_MIX_BY_SOURCE_SQL),
    (web.item_revenue_concentration, web.ITEM_REVENUE_CONCENTRATION_SQL),
    (web.category_revenue_shares, web.CATEGORY_REVENUE_SHARES_SQL),
    (web.flatten_items, web.FLATTEN_ITEMS_SQL),
    (web.ingest_web_export, web.INGEST_WEB_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_sql(spark, medium, job, sql):
    assert_same(job(spark, medium), sql, medium)


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_sql_on_odd_rows(spark, job, sql):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, odd), sql, odd)
