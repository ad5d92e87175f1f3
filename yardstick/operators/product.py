"""Product analytics over a flat event log.

Inputs are flat events (see ``yardstick.sources.web_export``) with at least
``user_pseudo_id``, ``event_day`` and ``event_name``; user tables carry one
row per user.  Rows with a null user are ignored everywhere.  Distinct
counts are expressed as grouped aggregates so Spark combines map-side and
shuffles on (period, user), which spreads a single very active user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardstick.functions.dates import month_start, week_start
from yardstick.functions.stats import safe_div

USER = "user_pseudo_id"
FUNNEL_STEPS = ("first_visit", "view_item", "add_to_cart", "begin_checkout", "purchase")


def _known_users(events: DataFrame) -> DataFrame:
    return events.where(F.col(USER).isNotNull())


def period_column(grain: str, day: str = "event_day"):
    if grain == "day":
        return F.col(day)
    if grain == "week":
        return week_start(day, "MON")
    if grain == "month":
        return month_start(day)
    raise ValueError(f"unknown grain {grain!r}")


def active_users(events: DataFrame, grains=("day", "week", "month")) -> DataFrame:
    """Distinct active users per period for each grain (day, Monday week, month).

    The three grains are produced from one scan: each distinct user-day is
    expanded into its three periods, then counted per (grain, period).
    """
    user_days = _known_users(events).select(USER, "event_day").distinct()
    periods = F.array(*[F.struct(F.lit(g).alias("grain"), period_column(g).alias("period_start"))
                        for g in grains])
    expanded = user_days.select(USER, F.inline(periods))
    return (expanded.groupBy("grain", "period_start")
            .agg(F.count_distinct(USER).alias("active_users")))


def stickiness(events: DataFrame, window_days: int = 30) -> DataFrame:
    """Daily users over distinct users of the trailing ``window_days`` days.

    Each active user-day covers the days [d, d + window - 1].  Clipping each
    cover at the user's next active day makes a user's covers disjoint, so
    +1/-1 deltas summed per day and run over a dense calendar give the
    trailing distinct count without any per-day distinct window.  The
    calendar runs from the first event day to window - 1 days past the last.
    """
    span = window_days - 1
    user_days = _known_users(events).select(USER, F.col("event_day").alias("day")).distinct()
    by_user = Window.partitionBy(USER).orderBy("day")
    covers = user_days.withColumn("next_day", F.lead("day").over(by_user)).select(
        F.col("day").alias("start"),
        F.date_add(F.least(F.date_add("day", span),
                           F.coalesce(F.date_sub("next_day", 1), F.date_add("day", span))), 1).alias("stop"),
    )
    deltas = (covers.select(F.col("start").alias("day"), F.lit(1).alias("d"))
              .unionByName(covers.select(F.col("stop").alias("day"), F.lit(-1).alias("d")))
              .groupBy("day").agg(F.sum("d").alias("delta")))
    dau = user_days.groupBy("day").agg(F.count("*").alias("dau"))
    bounds = user_days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", F.date_add("hi", span))).alias("day"))
    # The calendar has one row per day, so this ordered window is small.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    dense = (calendar.join(deltas, "day", "left").join(dau, "day", "left")
             .select("day", F.coalesce("dau", F.lit(0)).cast("bigint").alias("dau"),
                     F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("bigint").alias("mau")))
    return dense.withColumn("stickiness", safe_div(F.col("dau"), F.col("mau")))


def _cohort_cells(events: DataFrame, users: DataFrame, segment: str | None, week_start_day: str):
    seg = [segment] if segment else []
    cohorts = users.select(USER, *seg, week_start("first_seen_date", week_start_day).alias("cohort_week"))
    activity = (_known_users(events)
                .select(USER, week_start("event_day", week_start_day).alias("activity_week")).distinct())
    cells = (activity.join(cohorts, USER)
             .withColumn("weeks_since", (F.datediff("activity_week", "cohort_week") / 7).cast("int"))
             .where(F.col("weeks_since") >= 0)
             .groupBy(*seg, "cohort_week", "weeks_since").agg(F.count("*").alias("active_users")))
    sizes = cohorts.groupBy(*seg, "cohort_week").agg(F.count("*").alias("cohort_size"))
    joined = cells.join(sizes, [*seg, "cohort_week"]) if not seg else cells.join(
        sizes, [cells[c].eqNullSafe(sizes[c]) for c in seg] + [cells.cohort_week == sizes.cohort_week]
    ).select(*[cells[c] for c in seg], cells.cohort_week, "weeks_since", "cohort_size", "active_users")
    return joined.withColumn("retention", F.col("active_users") / F.col("cohort_size"))


def cohort_retention(events: DataFrame, users: DataFrame, week_start_day: str = "TUE") -> DataFrame:
    """Share of each weekly first-seen cohort active in each later week.

    Cohorts come from the user table (first_seen_date); activity from the
    event log, restricted to users in the user table.  Weeks start on
    ``week_start_day``; negative ages are dropped and empty cells absent.
    """
    return _cohort_cells(events, users, None, week_start_day).select(
        "cohort_week", "weeks_since", "cohort_size", "active_users", "retention")


def retention_curve(events: DataFrame, users: DataFrame, segment: str = "traffic_source",
                    weeks: int = 12, week_start_day: str = "TUE") -> DataFrame:
    """Unweighted mean cohort retention per segment and age, ages 0..weeks."""
    cells = _cohort_cells(events, users, segment, week_start_day).where(F.col("weeks_since") <= weeks)
    return cells.groupBy(segment, "weeks_since").agg(
        F.count("*").alias("cohorts"), F.avg("retention").alias("mean_retention"))


def conversion_funnel(events: DataFrame, steps=FUNNEL_STEPS) -> DataFrame:
    """Users reaching each funnel step, cumulatively and in any time order.

    Step one counts every distinct user.  Step k counts users with at least
    one event of every step 2..k.  Rates are against step one and the
    previous step (null on a zero denominator).
    """
    flags = [F.max(F.when(F.col("event_name") == s, 1).otherwise(0)).alias(f"s{i}")
             for i, s in enumerate(steps) if i > 0]
    per_user = _known_users(events).groupBy(USER).agg(*flags)
    reached = [F.lit(1)]
    for i in range(1, len(steps)):
        reached.append(reached[-1] * F.col(f"s{i}"))
    totals = per_user.agg(*[F.sum(r).alias(f"r{i}") for i, r in enumerate(reached)])
    rows = F.array(*[F.struct(F.lit(i + 1).alias("step"), F.lit(s).alias("event_name"),
                              F.coalesce(F.col(f"r{i}"), F.lit(0)).cast("bigint").alias("users"),
                              F.col("r0").cast("bigint").alias("first"),
                              F.col(f"r{max(i - 1, 0)}").cast("bigint").alias("previous"))
                     for i, s in enumerate(steps)])
    long = totals.select(F.inline(rows))
    return long.select(
        "step", "event_name", "users",
        safe_div(F.col("users"), F.col("first")).alias("rate_from_start"),
        F.when(F.col("step") == 1, F.lit(1.0)).otherwise(
            safe_div(F.col("users"), F.col("previous"))).alias("rate_from_previous"),
    )


def time_to_first_purchase(events: DataFrame, users: DataFrame, purchase: str = "purchase") -> DataFrame:
    """Days from first seen to first purchase for buyers in the user table (floored at 0).

    The purchase log is reduced to one row per buyer before the join.
    """
    first = (_known_users(events).where(F.col("event_name") == purchase)
             .groupBy(USER).agg(F.min("event_day").alias("first_purchase_day")))
    return (first.join(users.select(USER, "first_seen_date"), USER)
            .select(USER, "first_seen_date", "first_purchase_day",
                    F.greatest(F.datediff("first_purchase_day", "first_seen_date"), F.lit(0))
                    .cast("int").alias("days_to_purchase")))


def feature_adoption(events: DataFrame) -> DataFrame:
    """Per Monday week and event name: its users over the week's active users."""
    ev = _known_users(events).select(USER, "event_name", week_start("event_day", "MON").alias("week_start"))
    by_event = ev.groupBy("week_start", "event_name").agg(F.count_distinct(USER).alias("users"))
    by_week = ev.groupBy("week_start").agg(F.count_distinct(USER).alias("active_users"))
    return (by_event.join(by_week, "week_start")
            .withColumn("adoption", F.col("users") / F.col("active_users")))


def weekly_kpis(events: DataFrame) -> DataFrame:
    """Users, sessions, events, purchases and revenue per Monday week.

    Expects distinct hits (exact repeats removed) with a user.
    """
    ev = _known_users(events).withColumn("week_start", week_start("event_day", "MON"))
    is_purchase = F.col("event_name") == "purchase"
    out = ev.groupBy("week_start").agg(
        F.count_distinct(USER).alias("active_users"),
        F.count_distinct(F.when(F.col("session_id").isNotNull(), F.struct(USER, "session_id"))).alias("sessions"),
        F.count("*").alias("events"),
        F.count_if(is_purchase).alias("purchases"),
        F.sum(F.when(is_purchase, F.coalesce("purchase_revenue", F.lit(0.0))).otherwise(0.0)).alias("revenue"),
    )
    return out.withColumn("revenue_per_user", safe_div(F.col("revenue"), F.col("active_users")))


def channel_scorecard(events: DataFrame, source: str = "traffic_source", medium: str = "traffic_medium") -> DataFrame:
    """Events, purchases and revenue per distinct user for each source and medium."""
    is_purchase = F.col("event_name") == "purchase"
    out = _known_users(events).groupBy(F.col(source).alias("source"), F.col(medium).alias("medium")).agg(
        F.count_distinct(USER).alias("users"),
        F.count("*").alias("events"),
        F.count_if(is_purchase).alias("purchases"),
        F.sum(F.when(is_purchase, F.coalesce("purchase_revenue", F.lit(0.0))).otherwise(0.0)).alias("revenue"),
    )
    return out.select("*", *[safe_div(F.col(c), F.col("users")).alias(f"{c}_per_user")
                             for c in ("events", "purchases", "revenue")])


def user_profiles(events: DataFrame) -> DataFrame:
    """One profile per user: first day, modal device and country, activity ratios, converter flag."""
    eng = F.greatest(F.coalesce("engagement_time_msec", F.lit(0)), F.lit(0))
    out = _known_users(events).groupBy(USER).agg(
        F.min("event_day").alias("first_seen_day"),
        F.mode("device_category", True).alias("device_category"),
        F.mode("country", True).alias("country"),
        F.count("*").alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.sum(eng).alias("_eng"),
        F.bool_or(F.col("event_name") == "purchase").alias("is_converter"),
    )
    return out.select(USER, "first_seen_day", "device_category", "country", "events", "sessions",
                      safe_div(F.col("events"), F.col("sessions")).alias("events_per_session"),
                      (F.col("_eng") / F.col("events")).alias("engagement_per_event"), "is_converter")


def user_features(events: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """Numeric behaviour features per user, plus distinct item categories.

    ``items`` has one row per (user, item_category) seen on the user's
    hits; users without categories get 0.
    """
    name = F.col("event_name")
    eng = F.greatest(F.coalesce("engagement_time_msec", F.lit(0)), F.lit(0))
    base = _known_users(events).groupBy(USER).agg(
        F.count("*").alias("total_events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("event_day").alias("active_days"),
        (F.sum(eng) / 1000.0).alias("total_engagement_sec"),
        F.count_if(name == "purchase").alias("purchases"),
        F.sum(F.when(name == "purchase", F.coalesce("purchase_revenue", F.lit(0.0))).otherwise(0.0)).alias("revenue"),
        F.count_if(name == "add_to_cart").alias("add_to_carts"),
        F.count_if(name == "page_view").alias("page_views"),
    )
    if items is None:
        return base.withColumn("item_categories", F.lit(0).cast("bigint"))
    cats = (items.where(F.col(USER).isNotNull() & F.col("item_category").isNotNull())
            .groupBy(USER).agg(F.count_distinct("item_category").alias("item_categories")))
    return (base.join(cats, USER, "left")
            .withColumn("item_categories", F.coalesce("item_categories", F.lit(0)).cast("bigint")))


def headline_kpis(events: DataFrame, days: int = 30, weeks: int = 4) -> DataFrame:
    """Recent mean daily and weekly users, latest month's users and DAU/MAU.

    The period counts are tiny (one row per period), so the latest periods
    are picked with a rank per grain and averaged in one aggregate.
    """
    counts = active_users(events)
    latest = Window.partitionBy("grain").orderBy(F.col("period_start").desc())
    ranked = counts.withColumn("rk", F.row_number().over(latest))
    g, rk, n = F.col("grain"), F.col("rk"), F.col("active_users")
    out = ranked.agg(
        F.avg(F.when((g == "day") & (rk <= days), n)).alias("avg_daily_users"),
        F.avg(F.when((g == "week") & (rk <= weeks), n)).alias("avg_weekly_users"),
        F.max(F.when((g == "month") & (rk == 1), n)).alias("latest_monthly_users"),
    )
    return out.withColumn("dau_over_mau", safe_div(F.col("avg_daily_users"), F.col("latest_monthly_users")))


def category_mix(users: DataFrame, events: DataFrame, users_col: str = "device_category",
                 events_col: str = "device_category") -> DataFrame:
    """Share of users per category, side by side for the user table and the event log.

    A category seen in only one source gets count 0 and share 0 in the other.
    Null categories form their own group.
    """
    from_users = users.groupBy(F.col(users_col).alias("device_category")).agg(F.count("*").alias("count"))
    from_events = (_known_users(events).select(USER, F.col(events_col).alias("device_category")).distinct()
                   .groupBy("device_category").agg(F.count("*").alias("count")))
    tagged = (from_users.withColumn("source", F.lit("users"))
              .unionByName(from_events.withColumn("source", F.lit("events"))))
    t = tagged.alias("t")
    grid = (tagged.select("device_category").distinct()
            .withColumn("source", F.explode(F.array(F.lit("users"), F.lit("events")))).alias("g"))
    full = grid.join(t, [F.col("g.device_category").eqNullSafe(F.col("t.device_category")),
                         F.col("g.source") == F.col("t.source")], "left").select(
        F.col("g.device_category").alias("device_category"), F.col("g.source").alias("source"),
        F.coalesce(F.col("t.count"), F.lit(0)).cast("bigint").alias("count"))
    totals = Window.partitionBy("source")
    return full.withColumn("share", F.coalesce(safe_div(F.col("count"), F.sum("count").over(totals)), F.lit(0.0)))


def slice_audience(events: DataFrame, users: DataFrame | None = None, start=None, end=None,
                   filters: dict[str, list] | None = None) -> DataFrame:
    """Events inside [start, end] (UTC days, either bound optional) whose columns
    match the listed values, an empty list meaning no filter on that column;
    with ``users``, only users of the user table are kept (a semi-join)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("event_day") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("event_day") <= F.lit(end).cast("date"))
    for col, values in (filters or {}).items():
        if values:
            cond = cond & F.col(col).isin(list(values))
    kept = _known_users(events).where(cond)
    if users is not None:
        kept = kept.join(users.select(USER), USER, "left_semi")
    return kept


def cohort_extremes(retention: DataFrame, age: int = 4, k: int = 5) -> DataFrame:
    """The ``k`` best and ``k`` worst cohorts by retention at ``weeks_since`` =
    ``age`` (ties to the earlier cohort), as two top-k lists unioned, with
    ``extreme`` ('best' or 'worst') and the rank within the list."""
    at_age = retention.where(F.col("weeks_since") == age)
    best = Window.orderBy(F.col("retention").desc(), F.col("cohort_week"))
    worst = Window.orderBy(F.col("retention").asc(), F.col("cohort_week"))
    # One row per cohort at one age: the ranking windows hold a few hundred rows at most.
    top = at_age.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).withColumn(
        "extreme", F.lit("best"))
    bottom = at_age.withColumn("rank", F.row_number().over(worst)).where(F.col("rank") <= k).withColumn(
        "extreme", F.lit("worst"))
    return top.unionByName(bottom).select("extreme", "rank", "cohort_week", "cohort_size", "active_users",
                                          "retention")
