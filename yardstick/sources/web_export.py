"""The nested daily web-analytics export: flatten, deduplicate, ingest.

The export holds one row per hit with device/geo/traffic structs, a
key/value parameter array and an item array.  ``flatten_events`` turns it
into one flat row per hit with typed parameters pulled out by key;
``flatten_items`` gives one row per item on commerce hits.  ``ingest``
writes the flat table partitioned by event day and replaces only the days
it touches, so a rerun for a late export day never doubles rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardstick.functions.dates import utc_date_from_micros
from yardstick.functions.fingerprint import FP_COLS, with_fingerprint
from yardstick.sources.versions import read_days, write_days

COMMERCE_EVENTS = ("view_item", "add_to_cart", "begin_checkout", "purchase")
#: Jobs that choose all of these columns count hits and sessions per user or period.
SESSION_COUNTS = {"user_pseudo_id", "session_id", "event_day"}


def param(key: str, kind: str = "int_value", params: str = "event_params") -> Column:
    """Typed value of the first parameter named ``key``; null when absent."""
    first = F.try_element_at(F.filter(F.col(params), lambda p: p["key"] == F.lit(key)), F.lit(1))
    return first["value"][kind]


def flat_columns() -> dict[str, Column]:
    """The flat event columns, as expressions over the raw export row."""
    return {
        "event_day": utc_date_from_micros("event_timestamp"),
        "export_date": F.try_to_timestamp(F.col("event_date"), F.lit("yyyyMMdd")).cast("date"),
        "event_ts": F.timestamp_micros("event_timestamp"),
        "event_name": F.col("event_name"),
        "user_pseudo_id": F.col("user_pseudo_id"),
        "session_id": param("ga_session_id"),
        "engagement_time_msec": param("engagement_time_msec"),
        "page_location": param("page_location", "string_value"),
        "page_title": param("page_title", "string_value"),
        "device_category": F.col("device.category"),
        "device_os": F.col("device.operating_system"),
        "country": F.col("geo.country"),
        "region": F.col("geo.region"),
        "traffic_source": F.col("traffic_source.source"),
        "traffic_medium": F.col("traffic_source.medium"),
        "campaign_name": F.col("traffic_source.name"),
        "purchase_revenue": F.col("ecommerce.purchase_revenue_in_usd"),
        "transaction_id": F.col("ecommerce.transaction_id"),
        "total_item_quantity": F.col("ecommerce.total_item_quantity"),
    }


FLAT_ORDER = [
    "event_day", "export_date", "event_ts", "event_name", "user_pseudo_id", "session_id",
    "engagement_time_msec", "page_location", "page_title", "device_category", "device_os",
    "country", "region", "traffic_source", "traffic_medium", "campaign_name",
    "purchase_revenue", "transaction_id", "total_item_quantity",
]


def flatten_events(export: DataFrame, columns: list[str] | None = None, dedupe: bool = True,
                   extra: dict[str, Column] | None = None) -> DataFrame:
    """One flat row per hit.

    ``columns`` picks the flat columns a job needs (all by default) so the
    scan reads only the nested fields behind them.  With ``dedupe`` exact
    repeats of the raw row are kept once: the duplicate check runs on a
    128-bit fingerprint of the whole raw row, so only the chosen columns are
    shuffled.  ``extra`` adds further expressions over the raw row (for
    example the item array).

    For jobs that count sessions, repeats are looked for among the hits of one
    user and hour.  Most hits of a session then lie in one partition, so the
    job's own grouping shrinks them before it shuffles.  The hour spreads very
    active users over many partitions.
    """
    exprs = flat_columns()
    chosen = {name: exprs[name] for name in (columns or FLAT_ORDER)}
    if extra:
        chosen.update(extra)
    if dedupe:
        fp = with_fingerprint(export)
        if SESSION_COUNTS <= set(columns or []):
            hour = (F.col("event_timestamp") / 3_600_000_000).cast("bigint").alias("_hour")
            out = fp.select(*FP_COLS, hour, *[e.alias(n) for n, e in chosen.items()])
            near = out.repartition("user_pseudo_id", "_hour")
            return near.dropDuplicates([*FP_COLS, "user_pseudo_id", "_hour"]).drop(*FP_COLS, "_hour")
        out = fp.select(*[F.col(c) for c in FP_COLS], *[e.alias(n) for n, e in chosen.items()])
        return out.dropDuplicates(list(FP_COLS)).drop(*FP_COLS)
    return export.select(*[e.alias(n) for n, e in chosen.items()])


def flatten_items(export: DataFrame, event_names=COMMERCE_EVENTS) -> DataFrame:
    """One row per item on commerce hits, exact repeat hits once.

    Item fields are copied unchanged; ``line_value`` is price × quantity
    (null if either is null).  Hits with an empty item list give no rows.
    """
    hits = flatten_events(
        export.where(F.col("event_name").isin(list(event_names))),
        columns=["event_ts", "event_name", "user_pseudo_id", "transaction_id"],
        extra={"items": F.col("items")},
    )
    exploded = hits.select("event_ts", "event_name", "user_pseudo_id", "transaction_id",
                           F.inline("items"))
    return exploded.select(
        "event_ts", "event_name", "user_pseudo_id", "transaction_id", "item_id", "item_name",
        "item_category", "price_in_usd", "quantity",
        (F.col("price_in_usd") * F.col("quantity")).alias("line_value"),
    )


def ingest_frames(export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): distinct flat rows with a user, and rows without one."""
    flat = flatten_events(export)
    clean = flat.where(F.col("user_pseudo_id").isNotNull())
    quarantine = flat.where(F.col("user_pseudo_id").isNull()).withColumn(
        "reason", F.lit("null user_pseudo_id"))
    return clean, quarantine


def ingest(export: DataFrame, table: str, quarantine: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Write the flat table and the quarantined rows, by export day and then event day; returns the table.

    Only export days from ``start`` to ``end`` (``YYYYMMDD``, both included) are read, all by default.
    A rerun replaces everything that came from the export days it reads, under whatever event day it lay."""
    if start:
        export = export.where(F.col("event_date") >= start)
    if end:
        export = export.where(F.col("event_date") <= end)
    clean, rejected = ingest_frames(export)
    days = export.select(flat_columns()["export_date"].alias("export_date"))
    write_days(rejected, days, quarantine, "export_date", ("event_day",))
    write_days(clean.select(*FLAT_ORDER), days, table, "export_date", ("event_day",))
    return read_days(export.sparkSession, table, "export_date", clean.select(*FLAT_ORDER))
