"""Web-shop reports from the nested analytics export and the user table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardstick.operators import concentration as C
from yardstick.operators import product as P
from yardstick.operators import quality as Q
from yardstick.functions.dates import month_start, week_start
from yardstick.session import run_folder
from yardstick.sources import web_export as W
from yardstick.sources.tables import read_table


def _events(spark, base, columns, dedupe=True, extra=None, event_name=None):
    """Flat events; copies share their event name, so choosing one first spares the other rows the shuffle."""
    raw = read_table(spark, base, "web_events")
    if event_name:
        raw = raw.where(F.col("event_name") == event_name)
    return W.flatten_events(raw, columns=columns, dedupe=dedupe, extra=extra)


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Tuesday-week cohorts from the user table, active share in each later week."""
    events = _events(spark, base, ["user_pseudo_id", "event_day"], dedupe=False)
    users = read_table(spark, base, "web_users")
    return P.cohort_retention(events, users)


COHORT_RETENTION_SQL = """
WITH u AS (
  SELECT user_pseudo_id, first_seen_date - CAST((dayofweek(first_seen_date) + 5) % 7 AS INTEGER) AS cohort_week
  FROM web_users),
e AS (
  SELECT DISTINCT user_pseudo_id, d - CAST((dayofweek(d) + 5) % 7 AS INTEGER) AS activity_week
  FROM (SELECT user_pseudo_id, CAST(make_timestamp(event_timestamp) AS DATE) AS d
        FROM web_events WHERE user_pseudo_id IS NOT NULL)),
cells AS (
  SELECT u.cohort_week, CAST((e.activity_week - u.cohort_week) / 7 AS INTEGER) AS weeks_since,
         COUNT(*) AS active_users
  FROM e JOIN u USING (user_pseudo_id)
  WHERE e.activity_week >= u.cohort_week GROUP BY 1, 2),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM u GROUP BY 1)
SELECT c.cohort_week, c.weeks_since, s.cohort_size, c.active_users,
       c.active_users / s.cohort_size AS retention
FROM cells c JOIN sizes s USING (cohort_week)
"""

# Shared SQL fragments for the oracles: the UTC day of a hit and its parameters.
_DAY = "CAST(make_timestamp(event_timestamp) AS DATE)"
_MON = "CAST(date_trunc('week', {d}) AS DATE)"
_SESSION = "list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value"
_ENGAGE = "list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value"


def active_users(spark: SparkSession, base: str) -> DataFrame:
    """Distinct active users per day, Monday week and month (repeats irrelevant)."""
    return P.active_users(_events(spark, base, ["user_pseudo_id", "event_day"], dedupe=False))


ACTIVE_USERS_SQL = f"""
WITH d AS (SELECT DISTINCT user_pseudo_id, {_DAY} AS day FROM web_events WHERE user_pseudo_id IS NOT NULL)
SELECT 'day' AS grain, day AS period_start, COUNT(DISTINCT user_pseudo_id) AS active_users FROM d GROUP BY 1, 2
UNION ALL
SELECT 'week', {_MON.format(d='day')}, COUNT(DISTINCT user_pseudo_id) FROM d GROUP BY 1, 2
UNION ALL
SELECT 'month', CAST(date_trunc('month', day) AS DATE), COUNT(DISTINCT user_pseudo_id) FROM d GROUP BY 1, 2
"""


def stickiness(spark: SparkSession, base: str) -> DataFrame:
    """DAU over trailing-30-day distinct users on a dense calendar."""
    return P.stickiness(_events(spark, base, ["user_pseudo_id", "event_day"], dedupe=False))


STICKINESS_SQL = f"""
WITH d AS (SELECT DISTINCT user_pseudo_id, {_DAY} AS day FROM web_events WHERE user_pseudo_id IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day) + 29, INTERVAL 1 DAY)) AS DATE) AS day FROM d),
m AS (SELECT cal.day,
             (SELECT COUNT(*) FROM d WHERE d.day = cal.day) AS dau,
             (SELECT COUNT(DISTINCT user_pseudo_id) FROM d WHERE d.day BETWEEN cal.day - 29 AND cal.day) AS mau
      FROM cal)
SELECT day, dau, mau, CASE WHEN mau = 0 THEN NULL ELSE dau / mau END AS stickiness FROM m
"""


def retention_curve_by_source(spark: SparkSession, base: str) -> DataFrame:
    """Mean cohort retention by age (0..12 weeks) per acquisition source."""
    events = _events(spark, base, ["user_pseudo_id", "event_day"], dedupe=False)
    return P.retention_curve(events, read_table(spark, base, "web_users"), "traffic_source", 12)


RETENTION_CURVE_BY_SOURCE_SQL = f"""
WITH u AS (
  SELECT user_pseudo_id, traffic_source,
         first_seen_date - CAST((dayofweek(first_seen_date) + 5) % 7 AS INTEGER) AS cohort_week FROM web_users),
e AS (
  SELECT DISTINCT user_pseudo_id, d - CAST((dayofweek(d) + 5) % 7 AS INTEGER) AS activity_week
  FROM (SELECT user_pseudo_id, {_DAY} AS d FROM web_events WHERE user_pseudo_id IS NOT NULL)),
cells AS (
  SELECT u.traffic_source, u.cohort_week, CAST((e.activity_week - u.cohort_week) / 7 AS INTEGER) AS weeks_since,
         COUNT(*) AS active_users
  FROM e JOIN u USING (user_pseudo_id) WHERE e.activity_week >= u.cohort_week GROUP BY 1, 2, 3),
sizes AS (SELECT traffic_source, cohort_week, COUNT(*) AS cohort_size FROM u GROUP BY 1, 2)
SELECT c.traffic_source, c.weeks_since, COUNT(*) AS cohorts, AVG(c.active_users / s.cohort_size) AS mean_retention
FROM cells c JOIN sizes s ON c.traffic_source IS NOT DISTINCT FROM s.traffic_source AND c.cohort_week = s.cohort_week
WHERE c.weeks_since <= 12
GROUP BY 1, 2
"""


def conversion_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Users reaching each shop funnel step, any time order."""
    return P.conversion_funnel(_events(spark, base, ["user_pseudo_id", "event_name"], dedupe=False))


CONVERSION_FUNNEL_SQL = """
WITH f AS (
  SELECT user_pseudo_id,
         MAX(CASE WHEN event_name = 'view_item' THEN 1 ELSE 0 END) AS s1,
         MAX(CASE WHEN event_name = 'add_to_cart' THEN 1 ELSE 0 END) AS s2,
         MAX(CASE WHEN event_name = 'begin_checkout' THEN 1 ELSE 0 END) AS s3,
         MAX(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) AS s4
  FROM web_events WHERE user_pseudo_id IS NOT NULL GROUP BY 1),
t AS (SELECT COUNT(*) AS r0, SUM(s1) AS r1, SUM(s1 * s2) AS r2, SUM(s1 * s2 * s3) AS r3,
             SUM(s1 * s2 * s3 * s4) AS r4 FROM f),
l AS (
  SELECT 1 AS step, 'first_visit' AS event_name, r0 AS users, r0 AS first, r0 AS prev FROM t UNION ALL
  SELECT 2, 'view_item', r1, r0, r0 FROM t UNION ALL
  SELECT 3, 'add_to_cart', r2, r0, r1 FROM t UNION ALL
  SELECT 4, 'begin_checkout', r3, r0, r2 FROM t UNION ALL
  SELECT 5, 'purchase', r4, r0, r3 FROM t)
SELECT step, event_name, CAST(users AS BIGINT) AS users,
       CASE WHEN first = 0 THEN NULL ELSE users / first END AS rate_from_start,
       CASE WHEN step = 1 THEN 1.0 WHEN prev = 0 THEN NULL ELSE users / prev END AS rate_from_previous
FROM l
"""


def time_to_first_purchase(spark: SparkSession, base: str) -> DataFrame:
    """Days from first seen to first purchase per buyer in the user table."""
    events = _events(spark, base, ["user_pseudo_id", "event_name", "event_day"], dedupe=False)
    return P.time_to_first_purchase(events, read_table(spark, base, "web_users"))


TIME_TO_FIRST_PURCHASE_SQL = f"""
WITH p AS (SELECT user_pseudo_id, MIN({_DAY}) AS first_purchase_day FROM web_events
           WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL GROUP BY 1)
SELECT u.user_pseudo_id, u.first_seen_date, p.first_purchase_day,
       CAST(greatest(p.first_purchase_day - u.first_seen_date, 0) AS INTEGER) AS days_to_purchase
FROM p JOIN web_users u USING (user_pseudo_id)
"""


def feature_adoption(spark: SparkSession, base: str) -> DataFrame:
    """Weekly share of active users who triggered each event type."""
    return P.feature_adoption(_events(spark, base, ["user_pseudo_id", "event_name", "event_day"], dedupe=False))


FEATURE_ADOPTION_SQL = f"""
WITH e AS (SELECT user_pseudo_id, event_name, {_MON.format(d=_DAY)} AS week_start
           FROM web_events WHERE user_pseudo_id IS NOT NULL),
a AS (SELECT week_start, COUNT(DISTINCT user_pseudo_id) AS active_users FROM e GROUP BY 1)
SELECT week_start, event_name, COUNT(DISTINCT user_pseudo_id) AS users, a.active_users,
       COUNT(DISTINCT user_pseudo_id) / a.active_users AS adoption
FROM e JOIN a USING (week_start) GROUP BY week_start, event_name, a.active_users
"""


def weekly_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Weekly users, sessions, events, purchases and revenue (exact repeats once)."""
    events = _events(spark, base, ["user_pseudo_id", "event_day", "event_name", "session_id", "purchase_revenue"])
    return P.weekly_kpis(events)


WEEKLY_KPIS_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM web_events),
f AS (SELECT user_pseudo_id, event_name, {_SESSION} AS session_id,
             ecommerce.purchase_revenue_in_usd AS rev, {_MON.format(d=_DAY)} AS week_start
      FROM e WHERE user_pseudo_id IS NOT NULL)
SELECT week_start, COUNT(DISTINCT user_pseudo_id) AS active_users,
       COUNT(DISTINCT CASE WHEN session_id IS NOT NULL THEN user_pseudo_id || '|' || session_id END) AS sessions,
       COUNT(*) AS events, COUNT(*) FILTER (WHERE event_name = 'purchase') AS purchases,
       SUM(CASE WHEN event_name = 'purchase' THEN coalesce(rev, 0) ELSE 0 END) AS revenue,
       SUM(CASE WHEN event_name = 'purchase' THEN coalesce(rev, 0) ELSE 0 END) / COUNT(DISTINCT user_pseudo_id) AS revenue_per_user
FROM f GROUP BY 1
"""


def channel_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Per traffic source and medium: users and per-user events, purchases, revenue."""
    events = _events(spark, base, ["user_pseudo_id", "event_name", "purchase_revenue",
                                   "traffic_source", "traffic_medium"])
    return P.channel_scorecard(events)


CHANNEL_SCORECARD_SQL = """
WITH e AS (SELECT DISTINCT * FROM web_events),
f AS (SELECT user_pseudo_id, event_name, ecommerce.purchase_revenue_in_usd AS rev,
             traffic_source.source AS source, traffic_source.medium AS medium
      FROM e WHERE user_pseudo_id IS NOT NULL),
g AS (SELECT source, medium, COUNT(DISTINCT user_pseudo_id) AS users, COUNT(*) AS events,
             COUNT(*) FILTER (WHERE event_name = 'purchase') AS purchases,
             SUM(CASE WHEN event_name = 'purchase' THEN coalesce(rev, 0) ELSE 0 END) AS revenue
      FROM f GROUP BY 1, 2)
SELECT source, medium, users, events, purchases, revenue, events / users AS events_per_user,
       purchases / users AS purchases_per_user, revenue / users AS revenue_per_user FROM g
"""


def user_profiles(spark: SparkSession, base: str) -> DataFrame:
    """One profile per user from the event log."""
    events = _events(spark, base, ["user_pseudo_id", "event_day", "event_name", "session_id",
                                   "engagement_time_msec", "device_category", "country"])
    return P.user_profiles(events)


USER_PROFILES_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM web_events),
f AS (SELECT user_pseudo_id, {_DAY} AS day, event_name, {_SESSION} AS session_id, {_ENGAGE} AS eng,
             device.category AS device_category, geo.country AS country
      FROM e WHERE user_pseudo_id IS NOT NULL),
dev AS (SELECT user_pseudo_id, device_category FROM (
          SELECT user_pseudo_id, device_category, row_number() OVER (PARTITION BY user_pseudo_id
                 ORDER BY COUNT(*) DESC, device_category) AS rn
          FROM f WHERE device_category IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
ctry AS (SELECT user_pseudo_id, country FROM (
          SELECT user_pseudo_id, country, row_number() OVER (PARTITION BY user_pseudo_id
                 ORDER BY COUNT(*) DESC, country) AS rn
          FROM f WHERE country IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
g AS (SELECT user_pseudo_id, MIN(day) AS first_seen_day, COUNT(*) AS events,
             COUNT(DISTINCT session_id) AS sessions, SUM(greatest(coalesce(eng, 0), 0)) AS eng,
             bool_or(event_name = 'purchase') AS is_converter FROM f GROUP BY 1)
SELECT g.user_pseudo_id, g.first_seen_day, dev.device_category, ctry.country, g.events, g.sessions,
       CASE WHEN g.sessions = 0 THEN NULL ELSE g.events / g.sessions END AS events_per_session,
       g.eng / g.events AS engagement_per_event, g.is_converter
FROM g LEFT JOIN dev USING (user_pseudo_id) LEFT JOIN ctry USING (user_pseudo_id)
"""


def _user_items(spark, base):
    # Only distinct categories are counted, so repeated hits may stay and nothing is shuffled here.
    items = W.flatten_events(read_table(spark, base, "web_events"), columns=["user_pseudo_id"], dedupe=False,
                             extra={"items": F.col("items")})
    return items.select("user_pseudo_id", F.explode("items.item_category").alias("item_category"))


def user_behaviour_features(spark: SparkSession, base: str) -> DataFrame:
    """Numeric behaviour features per user for segmentation."""
    events = _events(spark, base, ["user_pseudo_id", "event_day", "event_name", "session_id",
                                   "engagement_time_msec", "purchase_revenue"])
    return P.user_features(events, _user_items(spark, base))


USER_BEHAVIOUR_FEATURES_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM web_events),
f AS (SELECT user_pseudo_id, {_DAY} AS day, event_name, {_SESSION} AS session_id, {_ENGAGE} AS eng,
             ecommerce.purchase_revenue_in_usd AS rev, items FROM e WHERE user_pseudo_id IS NOT NULL),
c AS (SELECT user_pseudo_id, COUNT(DISTINCT cat) AS item_categories FROM (
        SELECT user_pseudo_id, unnest(items).item_category AS cat FROM f) WHERE cat IS NOT NULL GROUP BY 1)
SELECT user_pseudo_id, COUNT(*) AS total_events, COUNT(DISTINCT session_id) AS sessions,
       COUNT(DISTINCT day) AS active_days, SUM(greatest(coalesce(eng, 0), 0)) / 1000.0 AS total_engagement_sec,
       COUNT(*) FILTER (WHERE event_name = 'purchase') AS purchases,
       SUM(CASE WHEN event_name = 'purchase' THEN coalesce(rev, 0) ELSE 0 END) AS revenue,
       COUNT(*) FILTER (WHERE event_name = 'add_to_cart') AS add_to_carts,
       COUNT(*) FILTER (WHERE event_name = 'page_view') AS page_views,
       CAST(coalesce(ANY_VALUE(c.item_categories), 0) AS BIGINT) AS item_categories
FROM f LEFT JOIN c USING (user_pseudo_id) GROUP BY user_pseudo_id
"""


def headline_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Recent average daily and weekly users, latest month's users, DAU/MAU."""
    return P.headline_kpis(_events(spark, base, ["user_pseudo_id", "event_day"], dedupe=False))


HEADLINE_KPIS_SQL = f"""
WITH d AS (SELECT DISTINCT user_pseudo_id, {_DAY} AS day FROM web_events WHERE user_pseudo_id IS NOT NULL),
daily AS (SELECT day, COUNT(*) AS n FROM d GROUP BY 1 ORDER BY day DESC LIMIT 30),
weekly AS (SELECT {_MON.format(d='day')} AS w, COUNT(DISTINCT user_pseudo_id) AS n FROM d GROUP BY 1 ORDER BY w DESC LIMIT 4),
monthly AS (SELECT date_trunc('month', day) AS m, COUNT(DISTINCT user_pseudo_id) AS n FROM d GROUP BY 1 ORDER BY m DESC LIMIT 1)
SELECT (SELECT AVG(n) FROM daily) AS avg_daily_users, (SELECT AVG(n) FROM weekly) AS avg_weekly_users,
       (SELECT n FROM monthly) AS latest_monthly_users,
       (SELECT AVG(n) FROM daily) / (SELECT n FROM monthly) AS dau_over_mau
"""


def category_mix_by_source(spark: SparkSession, base: str) -> DataFrame:
    """Device-category shares, user table against event log, side by side."""
    events = _events(spark, base, ["user_pseudo_id", "device_category"], dedupe=False)
    return P.category_mix(read_table(spark, base, "web_users"), events)


CATEGORY_MIX_BY_SOURCE_SQL = """
WITH u AS (SELECT device_category, COUNT(*) AS n FROM web_users GROUP BY 1),
e AS (SELECT device_category, COUNT(*) AS n FROM (
        SELECT DISTINCT user_pseudo_id, device.category AS device_category FROM web_events
        WHERE user_pseudo_id IS NOT NULL) GROUP BY 1),
t AS (SELECT device_category, 'users' AS source, n FROM u UNION ALL SELECT device_category, 'events', n FROM e),
cats AS (SELECT DISTINCT device_category FROM t),
grid AS (SELECT device_category, s.source FROM cats, (VALUES ('users'), ('events')) s(source)),
full_ AS (SELECT g.device_category, g.source, CAST(coalesce(t.n, 0) AS BIGINT) AS count FROM grid g
          LEFT JOIN t ON g.device_category IS NOT DISTINCT FROM t.device_category AND g.source = t.source)
SELECT device_category, source, count,
       coalesce(count / NULLIF(SUM(count) OVER (PARTITION BY source), 0), 0.0) AS share FROM full_
"""


def _purchase_lines(spark, base):
    hits = W.flatten_events(read_table(spark, base, "web_events").where(F.col("event_name") == "purchase"),
                            columns=["event_day"], extra={"items": F.col("items")})
    lines = hits.select("event_day", F.inline("items"))
    return lines.withColumn("line_value", F.coalesce(F.col("price_in_usd") * F.col("quantity"), F.lit(0.0)))


def category_item_ranks(spark: SparkSession, base: str) -> DataFrame:
    """Shop items ranked by monthly revenue within their category, with each one's move since the month before."""
    hits = W.flatten_events(read_table(spark, base, "web_events").where(F.col("event_name") == "purchase"),
                            columns=["event_day"], extra={"items": F.col("items")})
    lines = hits.select(month_start("event_day").alias("month"), F.inline("items"))
    revenue = F.round(F.sum(F.col("price_in_usd") * F.col("quantity")), 2)
    items = (lines.where("item_category != '' AND item_id != ''").groupBy("month", "item_category", "item_id")
             .agg(revenue.alias("revenue")).where("revenue > 0"))
    group = Window.partitionBy("month", "item_category")
    ranked = items.withColumns({"share": F.col("revenue") / F.sum("revenue").over(group),
                                "rank": F.rank().over(group.orderBy(F.col("revenue").desc()))})
    before = ranked.select(F.add_months("month", 1).alias("month"), "item_category", "item_id", F.col("rank").alias("previous_rank"))
    return ranked.join(before, ["month", "item_category", "item_id"], "left").select(
        "month", "item_category", "item_id", "revenue", "share", "rank", "previous_rank",
        (F.col("previous_rank") - F.col("rank")).alias("rank_change"), (F.col("rank") == 1).alias("leader"))


CATEGORY_ITEM_RANKS_SQL = """
WITH e AS (SELECT DISTINCT * FROM web_events WHERE event_name = 'purchase'),
l AS (SELECT CAST(date_trunc('month', make_timestamp(event_timestamp)) AS DATE) AS month, unnest(items) AS i FROM e),
s AS (SELECT month, i.item_category AS item_category, i.item_id AS item_id, round(SUM(i.price_in_usd * i.quantity), 2) AS revenue
      FROM l WHERE i.item_category <> '' AND i.item_id <> '' GROUP BY 1, 2, 3),
r AS (SELECT *, revenue / SUM(revenue) OVER (PARTITION BY month, item_category) AS share,
             CAST(rank() OVER (PARTITION BY month, item_category ORDER BY revenue DESC) AS INTEGER) AS rank FROM s WHERE revenue > 0)
SELECT r.*, p.rank AS previous_rank, p.rank - r.rank AS rank_change, r.rank = 1 AS leader
FROM r LEFT JOIN r p ON p.month = r.month - INTERVAL 1 MONTH AND p.item_category = r.item_category AND p.item_id = r.item_id
"""


def item_revenue_concentration(spark: SparkSession, base: str) -> DataFrame:
    """Monthly top-10 share, HHI and Gini of purchase revenue across items."""
    from yardstick.session import checkpoint_dir

    checkpoint_dir(spark)
    lines = _purchase_lines(spark, base).withColumn("month", month_start("event_day"))
    # Item totals are written once so the three summaries share one scan of the export.
    per_item = (lines.groupBy("month", "item_id").agg(F.sum("line_value").alias("revenue"))
                .where(F.col("revenue") > 0)).checkpoint()
    out = C.concentration_summary(per_item, ["month"], "revenue", 10)
    return out.select("month", "items", "total_revenue", "top10_share", "hhi", "gini")


ITEM_REVENUE_CONCENTRATION_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM web_events WHERE event_name = 'purchase'),
l AS (SELECT CAST(date_trunc('month', {_DAY}) AS DATE) AS month, it.item_id AS item_id,
             coalesce(it.price_in_usd * it.quantity, 0) AS v
      FROM (SELECT event_timestamp, unnest(items) AS it FROM e)),
p AS (SELECT month, item_id, SUM(v) AS x FROM l GROUP BY 1, 2 HAVING SUM(v) > 0),
r AS (SELECT month, x, row_number() OVER (PARTITION BY month ORDER BY x) AS i,
             row_number() OVER (PARTITION BY month ORDER BY x DESC) AS d, COUNT(*) OVER (PARTITION BY month) AS n,
             SUM(x) OVER (PARTITION BY month) AS tot FROM p)
SELECT month, COUNT(*) AS items, SUM(x) AS total_revenue, SUM(CASE WHEN d <= 10 THEN x ELSE 0 END) / SUM(x) AS top10_share,
       SUM(x * x) / (SUM(x) * SUM(x)) AS hhi, SUM((2 * i - n - 1) * x) / (ANY_VALUE(n) * SUM(x)) AS gini
FROM r GROUP BY month
"""


def category_revenue_shares(spark: SparkSession, base: str) -> DataFrame:
    """Each item category's share of weekly purchase revenue."""
    lines = _purchase_lines(spark, base).withColumn("week_start", week_start("event_day", "MON"))
    per = lines.groupBy("week_start", "item_category").agg(F.sum("line_value").alias("revenue"))
    from pyspark.sql import Window
    return per.withColumn("share", F.try_divide(F.col("revenue"), F.sum("revenue").over(Window.partitionBy("week_start"))))


CATEGORY_REVENUE_SHARES_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM web_events WHERE event_name = 'purchase'),
l AS (SELECT {_MON.format(d=_DAY)} AS week_start, it.item_category AS item_category,
             coalesce(it.price_in_usd * it.quantity, 0) AS v FROM (SELECT event_timestamp, unnest(items) AS it FROM e)),
p AS (SELECT week_start, item_category, SUM(v) AS revenue FROM l GROUP BY 1, 2)
SELECT week_start, item_category, revenue,
       CASE WHEN SUM(revenue) OVER (PARTITION BY week_start) = 0 THEN NULL
            ELSE revenue / SUM(revenue) OVER (PARTITION BY week_start) END AS share FROM p
"""


def flatten_items(spark: SparkSession, base: str) -> DataFrame:
    """One row per item on commerce hits of the export."""
    return W.flatten_items(read_table(spark, base, "web_events"))


FLATTEN_ITEMS_SQL = """
WITH e AS (SELECT DISTINCT * FROM web_events
           WHERE event_name IN ('view_item', 'add_to_cart', 'begin_checkout', 'purchase')),
l AS (SELECT make_timestamp(event_timestamp) AS event_ts, event_name, user_pseudo_id,
             ecommerce.transaction_id AS transaction_id, unnest(items) AS it FROM e)
SELECT event_ts, event_name, user_pseudo_id, transaction_id, it.item_id AS item_id, it.item_name AS item_name,
       it.item_category AS item_category, it.price_in_usd AS price_in_usd, it.quantity AS quantity,
       it.price_in_usd * it.quantity AS line_value FROM l
"""


def ingest_web_export(spark: SparkSession, base: str) -> DataFrame:
    """Load all export days into a new flat event table and return it as written."""
    folder = run_folder(spark, "web-export")
    return W.ingest(read_table(spark, base, "web_events"), f"{folder}/events", f"{folder}/quarantine")


INGEST_WEB_EXPORT_SQL = """
WITH e AS (SELECT DISTINCT * FROM web_events WHERE user_pseudo_id IS NOT NULL)
SELECT CAST(make_timestamp(event_timestamp) AS DATE) AS event_day,
       CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS export_date,
       make_timestamp(event_timestamp) AS event_ts, event_name, user_pseudo_id,
       list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS session_id,
       list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS engagement_time_msec,
       list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location,
       list_filter(event_params, lambda p: p.key = 'page_title')[1].value.string_value AS page_title,
       device.category AS device_category, device.operating_system AS device_os, geo.country AS country,
       geo.region AS region, traffic_source.source AS traffic_source, traffic_source.medium AS traffic_medium,
       traffic_source.name AS campaign_name, ecommerce.purchase_revenue_in_usd AS purchase_revenue,
       ecommerce.transaction_id AS transaction_id, ecommerce.total_item_quantity AS total_item_quantity
FROM e
"""


def web_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Pass or fail of each data-quality check over the event and user tables."""
    events = read_table(spark, base, "web_events")
    users = read_table(spark, base, "web_users")
    checks = [
        Q.check_references(events, users, "user_pseudo_id", "events_orphan_users"),
        Q.check_date_range(events, "event_date", "2025-01-01", "2025-03-31", "events_date_range", "yyyyMMdd"),
        Q.check_date_range(users, "first_seen_date", "2025-01-01", "2025-03-31", "users_date_range"),
        Q.check_duplicates(events, None, "events_duplicates"),
        Q.check_duplicates(users, ["user_pseudo_id"], "users_duplicates"),
        Q.check_null_rates(events, 0.30, "events_null_rate"),
        Q.check_null_rates(users, 0.10, "users_null_rate"),
    ]
    return Q.union_checks(checks)


_EVENT_COLS = ["event_date", "event_timestamp", "event_name", "user_pseudo_id", "event_params", "device", "geo",
               "traffic_source", "ecommerce", "items"]
_USER_COLS = ["user_pseudo_id", "first_seen_date", "device_category", "device_os", "country", "traffic_source",
              "traffic_medium", "source"]


def _null_rate_sql(table, cols):
    shares = ", ".join(f"COUNT(*) FILTER (WHERE {c} IS NULL) / COUNT(*)" for c in cols)
    return f"(SELECT coalesce(greatest({shares}), 0.0) FROM {table})"


WEB_QUALITY_REPORT_SQL = f"""
SELECT 'events_orphan_users' AS "check", CAST(n AS DOUBLE) AS value, n = 0 AS passed FROM (
  SELECT COUNT(*) AS n FROM (SELECT DISTINCT user_pseudo_id FROM web_events WHERE user_pseudo_id IS NOT NULL) e
  WHERE NOT EXISTS (SELECT 1 FROM web_users u WHERE u.user_pseudo_id = e.user_pseudo_id))
UNION ALL
SELECT 'events_date_range', CAST(n AS DOUBLE), n = 0 FROM (
  SELECT COUNT(*) FILTER (WHERE d IS NULL OR strftime(d, '%Y%m%d') <> event_date
                          OR d < DATE '2025-01-01' OR d > DATE '2025-03-31') AS n
  FROM (SELECT event_date, CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS d FROM web_events))
UNION ALL
SELECT 'users_date_range', CAST(n AS DOUBLE), n = 0 FROM (
  SELECT COUNT(*) FILTER (WHERE first_seen_date IS NULL OR first_seen_date < DATE '2025-01-01'
                          OR first_seen_date > DATE '2025-03-31') AS n FROM web_users)
UNION ALL
SELECT 'events_duplicates', CAST(n AS DOUBLE), n = 0 FROM (
  SELECT (SELECT COUNT(*) FROM web_events) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM web_events)) AS n)
UNION ALL
SELECT 'users_duplicates', CAST(n AS DOUBLE), n = 0 FROM (
  SELECT coalesce(SUM(c - 1), 0) AS n FROM (SELECT COUNT(*) AS c FROM web_users GROUP BY user_pseudo_id))
UNION ALL
SELECT 'events_null_rate', v, v <= 0.30 FROM (SELECT {_null_rate_sql('web_events', _EVENT_COLS)} AS v)
UNION ALL
SELECT 'users_null_rate', v, v <= 0.10 FROM (SELECT {_null_rate_sql('web_users', _USER_COLS)} AS v)
"""


def write_quality_report(spark: SparkSession, base: str, out_path: str) -> DataFrame:
    """Write the quality report and return it; failing checks are reported, never raised."""
    report = web_quality_report(spark, base)
    report.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


BEHAVIOUR_FEATURES = ["total_events", "sessions", "active_days", "total_engagement_sec", "purchases", "revenue",
                      "add_to_carts", "page_views", "item_categories"]


def user_segmentation(spark: SparkSession, base: str) -> DataFrame:
    """Five behaviour segments (best of ten k-means starts) with labelled profiles and silhouette."""
    from yardstick.operators import segmentation as SG
    feats = user_behaviour_features(spark, base).select("user_pseudo_id", *[F.col(c).cast("double") for c in BEHAVIOUR_FEATURES])
    assigned, sil = SG.segment_users(feats, BEHAVIOUR_FEATURES, k=5, seed=11, starts=10)
    return SG.segment_profiles(assigned, read_table(spark, base, "web_users"), BEHAVIOUR_FEATURES, sil)


def select_segment_count(spark: SparkSession, base: str) -> DataFrame:
    """Inertia and silhouette of k-means segmentations for three to seven segments."""
    from yardstick.operators import segmentation as SG
    feats = user_behaviour_features(spark, base).select(*[F.col(c).cast("double") for c in BEHAVIOUR_FEATURES])
    return SG.select_k(feats, BEHAVIOUR_FEATURES, range(3, 8), seed=11)


def item_revenue_lorenz(spark: SparkSession, base: str) -> DataFrame:
    """Monthly Lorenz curve of purchase revenue across items, at every 1% of items:
    the share of the month's revenue held by the lowest-earning share of items."""
    lines = _purchase_lines(spark, base).withColumn("month", month_start("event_day"))
    per_item = lines.groupBy("month", "item_id").agg(F.sum("line_value").alias("revenue"))
    return C.lorenz_curve(per_item, ["month"], "revenue", 100)


def daily_revenue_zscore(spark: SparkSession, base: str) -> DataFrame:
    """Each day's purchase revenue (exact repeats once, null revenue as 0) against
    the mean and population deviation of all earlier days: an anomaly score
    that uses no future data."""
    from yardstick.operators.timeseries import expanding_zscore

    events = _events(spark, base, ["event_day", "purchase_revenue"], event_name="purchase")
    daily = events.groupBy("event_day").agg(
        F.sum(F.coalesce(F.col("purchase_revenue"), F.lit(0.0))).alias("revenue"))
    return expanding_zscore(daily, [], "event_day", "revenue")


def _page_path(url: str):
    """The page a URL names: lower-cased, without query string or fragment."""
    return F.lower(F.regexp_replace(F.col(url), r"[?#].*$", ""))


# Order of page views inside a session: time, then page, then a hash of the whole
# raw hit, so that hits at the same microsecond still have one fixed order.
PAGE_ORDER = ["event_ts", "page", "_tie"]


def _page_views(spark: SparkSession, base: str) -> DataFrame:
    raw = read_table(spark, base, "web_events").where((F.col("event_name") == "page_view") & F.col("user_pseudo_id").isNotNull())
    tie = F.xxhash64(*[F.col(f"`{c}`") for c in raw.columns])
    events = W.flatten_events(raw, columns=["user_pseudo_id", "session_id", "event_ts", "page_location"],
                              extra={"_tie": tie})
    return events.where(F.col("session_id").isNotNull()).select(
        "user_pseudo_id", "session_id", "event_ts", _page_path("page_location").alias("page"), "_tie")


def page_transition_graph(spark: SparkSession, base: str) -> DataFrame:
    """Directed page-to-next-page steps within sessions (exact repeats once), with
    how often each step occurs and in how many sessions."""
    from yardstick.operators.graphs import transition_edges

    views = _page_views(spark, base)
    return transition_edges(views, ["user_pseudo_id", "session_id"], PAGE_ORDER, "page").select(
        F.col("src").alias("from_page"), F.col("dst").alias("to_page"), "transitions",
        F.col("sequences").alias("sessions"))


def page_degree_centrality(spark: SparkSession, base: str) -> DataFrame:
    """Per page: distinct pages reached from it and leading to it, undirected
    degree and degree centrality in the session page-transition graph."""
    from yardstick.operators.graphs import degree_centrality, transition_edges

    views = _page_views(spark, base)
    edges = transition_edges(views, ["user_pseudo_id", "session_id"], PAGE_ORDER, "page")
    return degree_centrality(edges, views.select(F.col("page").alias("id"))).withColumnRenamed("id", "page")


def landing_page_reach(spark: SparkSession, base: str) -> DataFrame:
    """Fewest page-to-page steps from any session landing page to every page
    reachable in the session page-transition graph (landing pages at 0)."""
    from yardstick.operators.graphs import reachability

    edges, firsts = _page_edges(spark, base)
    reach = reachability(edges, firsts.select(F.col("page").alias("id")))
    return reach.withColumnRenamed("id", "page")


def home_page_ego_network(spark: SparkSession, base: str) -> DataFrame:
    """The page graph around the most common landing page: every step between
    that page and the pages linked to it, with step and session counts."""
    from yardstick.operators.graphs import ego_network

    edges, firsts = _page_edges(spark, base)
    top = firsts.groupBy("page").agg(F.count("*").alias("n")).agg(
        F.min_by("page", F.struct(-F.col("n"), F.col("page"))).alias("id"))
    return ego_network(edges, top).select(F.col("center").alias("landing_page"), F.col("src").alias("from_page"),
                                          F.col("dst").alias("to_page"), "transitions",
                                          F.col("sequences").alias("sessions"))


def user_feature_pca(spark: SparkSession, base: str) -> DataFrame:
    """Loadings and explained-variance ratio of the first three principal
    components of the standardised user behaviour features."""
    from yardstick.operators.segmentation import pca_project

    feats = user_behaviour_features(spark, base).select(
        "user_pseudo_id", *[F.col(c).cast("double") for c in BEHAVIOUR_FEATURES])
    loadings, _ = pca_project(feats, BEHAVIOUR_FEATURES, 3)
    return loadings


DAILY_REVENUE_ZSCORE_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM web_events WHERE event_name = 'purchase'),
d AS (SELECT {_DAY} AS event_day, SUM(coalesce(ecommerce.purchase_revenue_in_usd, 0)) AS revenue FROM e GROUP BY 1),
w AS (SELECT event_day, revenue,
             COUNT(*) OVER (ORDER BY event_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_rows,
             AVG(revenue) OVER (ORDER BY event_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_mean,
             stddev_pop(revenue) OVER (ORDER BY event_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_std
      FROM d)
SELECT event_day, revenue, prior_rows, prior_mean, CASE WHEN prior_rows > 0 THEN prior_std END AS prior_std,
       CASE WHEN prior_std > 1e-12 THEN (revenue - prior_mean) / prior_std END AS zscore FROM w
"""


_PAGE_VIEWS_SQL = f"""
SELECT user_pseudo_id, {_SESSION} AS session_id, event_timestamp AS ts,
       lower(regexp_replace(list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value,
                            '[?#].*$', '')) AS page
FROM (SELECT DISTINCT * FROM web_events)
WHERE event_name = 'page_view' AND user_pseudo_id IS NOT NULL AND {_SESSION} IS NOT NULL
"""

PAGE_TRANSITION_GRAPH_SQL = f"""
WITH v AS (SELECT * FROM ({_PAGE_VIEWS_SQL}) WHERE page IS NOT NULL),
s AS (SELECT user_pseudo_id, session_id, page AS from_page,
             lead(page) OVER (PARTITION BY user_pseudo_id, session_id ORDER BY ts, page) AS to_page FROM v)
SELECT from_page, to_page, COUNT(*) AS transitions, COUNT(DISTINCT (user_pseudo_id, session_id)) AS sessions
FROM s WHERE to_page IS NOT NULL GROUP BY 1, 2
"""

PAGE_DEGREE_CENTRALITY_SQL = f"""
WITH g AS ({PAGE_TRANSITION_GRAPH_SQL}),
l AS (SELECT DISTINCT from_page AS a, to_page AS b FROM g WHERE from_page <> to_page),
u AS (SELECT DISTINCT least(a, b) AS a, greatest(a, b) AS b FROM l),
ids AS (SELECT from_page AS id FROM g UNION SELECT to_page FROM g
        UNION SELECT page FROM ({_PAGE_VIEWS_SQL}) WHERE page IS NOT NULL),
od AS (SELECT a AS id, COUNT(*) AS c FROM l GROUP BY 1),
idg AS (SELECT b AS id, COUNT(*) AS c FROM l GROUP BY 1),
dg AS (SELECT id, COUNT(*) AS c FROM (SELECT a AS id FROM u UNION ALL SELECT b FROM u) GROUP BY 1),
n AS (SELECT COUNT(*) AS vertex_count FROM ids),
e AS (SELECT COUNT(*) AS edge_count FROM u)
SELECT ids.id AS page, coalesce(od.c, 0) AS out_degree, coalesce(idg.c, 0) AS in_degree, coalesce(dg.c, 0) AS degree,
       CASE WHEN n.vertex_count > 1 THEN coalesce(dg.c, 0) / (n.vertex_count - 1) ELSE 0.0 END AS degree_centrality,
       n.vertex_count, e.edge_count
FROM ids LEFT JOIN od USING (id) LEFT JOIN idg USING (id) LEFT JOIN dg USING (id), n, e
"""


def _page_edges(spark: SparkSession, base: str):
    from yardstick.operators.graphs import transition_edges
    from yardstick.operators.modelling import global_position

    views = _page_views(spark, base)
    edges = transition_edges(views, ["user_pseudo_id", "session_id"], PAGE_ORDER, "page")
    firsts = global_position(views, PAGE_ORDER, ["user_pseudo_id", "session_id"]).where(F.col("position") == 0)
    return edges, firsts


def page_graph_layers(spark: SparkSession, base: str) -> DataFrame:
    """Dependency layers of the session page graph: pages reachable only through
    earlier layers get the next layer; pages on or behind a navigation loop
    are flagged cyclic (no layer)."""
    from yardstick.operators.graphs import dag_layers

    edges, _ = _page_edges(spark, base)
    return dag_layers(edges.where(F.col("src") != F.col("dst"))).withColumnRenamed("id", "page")


def likely_paths_from_top_landing_page(spark: SparkSession, base: str) -> DataFrame:
    """From the most common landing page, the most probable navigation path to
    every reachable page: steps weighted by −ln P(next page | page), so the
    least total weight is the likeliest path; reports its probability, the
    page before it and the number of steps."""
    from yardstick.operators.graphs import shortest_paths

    edges, firsts = _page_edges(spark, base)
    out_total = edges.groupBy("src").agg(F.sum("transitions").alias("_out"))
    weighted = edges.join(out_total, "src").withColumn("weight", -F.log(F.col("transitions") / F.col("_out")))
    top = firsts.groupBy("page").agg(F.count("*").alias("n")).agg(
        F.min_by("page", F.struct(-F.col("n"), F.col("page"))).alias("id"))
    paths = shortest_paths(weighted, top)
    return paths.select(F.col("source").alias("landing_page"), F.col("id").alias("page"),
                        F.exp(-F.col("distance")).alias("path_probability"), "predecessor", "hops")
