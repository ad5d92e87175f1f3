"""Video-device fleet telemetry: validated sessions, buffering, errors, latency, bytes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardstick.functions import bootstrap as B
from yardstick.functions import stats as S
from yardstick.operators import concentration as C
from yardstick.operators import statistics as ST
from yardstick.session import run_folder
from yardstick.sources.tables import read_table
from yardstick.sources.versions import read_days, write_days

COLUMNS = ["session_id", "device_id", "device_type", "firmware_version", "region", "cdn", "started_at", "day",
           "playback_ms", "buffer_ms", "request_latency_ms", "bytes_transferred", "error_category"]

# Validation rules: (name, condition that must hold).
RULES = [
    ("playback_ms_missing_or_negative", lambda: F.col("playback_ms").isNotNull() & (F.col("playback_ms") >= 0)),
    ("buffer_ms_negative", lambda: F.col("buffer_ms") >= 0),
    ("request_latency_ms_negative", lambda: F.col("request_latency_ms") >= 0),
]


def checked_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Every session with ``day`` and the array of rules it fails (empty when valid)."""
    sessions = read_table(spark, base, "device_sessions").withColumn("day", F.to_date("started_at"))
    failed = F.filter(F.array(*[F.when(~F.coalesce(cond(), F.lit(False)), F.lit(name)) for name, cond in RULES]),
                      lambda x: x.isNotNull())
    return sessions.withColumn("failed_rules", failed)


def valid_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Valid playback sessions with their UTC day."""
    return checked_sessions(spark, base).where(F.size("failed_rules") == 0).select(*COLUMNS)


def write_device_sessions(checked: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Write valid sessions by day, and invalid ones with their failed rules to quarantine; returns the table.

    ``checked`` comes from ``checked_sessions``. A rerun replaces every day that it has sessions of."""
    valid = checked.where(F.size("failed_rules") == 0).select(*COLUMNS)
    write_days(checked.where(F.size("failed_rules") > 0), checked.select("day"), quarantine, "day")
    write_days(valid, checked.select("day"), table, "day")
    return read_days(checked.sparkSession, table, "day", valid)


def ingest_device_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Load all sessions into a new table of valid sessions by day and return it as written."""
    folder = run_folder(spark, "device-sessions")
    return write_device_sessions(checked_sessions(spark, base), f"{folder}/sessions", f"{folder}/quarantine")


INGEST_DEVICE_SESSIONS_SQL = """
SELECT session_id, device_id, device_type, firmware_version, region, cdn, started_at, CAST(started_at AS DATE) AS day,
       playback_ms, buffer_ms, request_latency_ms, bytes_transferred, error_category
FROM device_sessions WHERE playback_ms IS NOT NULL AND playback_ms >= 0 AND buffer_ms >= 0 AND request_latency_ms >= 0
"""


def buffering_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Mean per-session buffering ratio by device type and firmware."""
    valid = valid_sessions(spark, base)
    return valid.groupBy("device_type", "firmware_version").agg(
        F.count("*").alias("sessions"),
        F.avg(F.col("buffer_ms") / (F.col("playback_ms") + 1e-6)).alias("buffering_ratio"))


BUFFERING_RATIO_SQL = f"""
SELECT device_type, firmware_version, COUNT(*) AS sessions, AVG(buffer_ms / (playback_ms + 1e-6)) AS buffering_ratio
FROM ({INGEST_DEVICE_SESSIONS_SQL}) GROUP BY 1, 2
"""


def device_error_rates(spark: SparkSession, base: str) -> DataFrame:
    """Error rate per device type and firmware with Wilson 95% intervals."""
    s = read_table(spark, base, "device_sessions")
    g = s.groupBy("device_type", "firmware_version").agg(
        F.count("*").alias("sessions"), F.count("error_category").alias("errors"))
    low, high = S.wilson_interval(F.col("errors"), F.col("sessions"))
    return g.select("device_type", "firmware_version", "sessions", "errors",
                    F.coalesce(S.safe_div(F.col("errors"), F.col("sessions")), F.lit(0.0)).alias("rate"),
                    low.alias("ci_low"), high.alias("ci_high"))


DEVICE_ERROR_RATES_SQL = """
WITH g AS (SELECT device_type, firmware_version, COUNT(*) AS sessions, COUNT(error_category) AS errors,
                  COUNT(error_category) / COUNT(*) AS p, 1.959964 AS z FROM device_sessions GROUP BY 1, 2)
SELECT device_type, firmware_version, sessions, errors, p AS rate,
       (p + z * z / (2 * sessions) - z * sqrt(p * (1 - p) / sessions + z * z / (4 * sessions * sessions))) / (1 + z * z / sessions) AS ci_low,
       (p + z * z / (2 * sessions) + z * sqrt(p * (1 - p) / sessions + z * z / (4 * sessions * sessions))) / (1 + z * z / sessions) AS ci_high
FROM g
"""


def device_latency_bootstrap(spark: SparkSession, base: str) -> DataFrame:
    """Per region, mean latency on edge-a minus edge-b with the 95% interval that resampling each CDN's
    rows within the region would give."""
    sessions = read_table(spark, base, "device_sessions").where(F.col("cdn").isin("edge-a", "edge-b"))
    a, b = (F.when(F.col("cdn") == cdn, F.col("request_latency_ms")) for cdn in ("edge-a", "edge-b"))
    out = sessions.groupBy("region").agg((F.avg(a) - F.avg(b)).alias("diff"), *B.moments(a, "a"), *B.moments(b, "b"))
    shape = B.difference(B.mean_cumulants("a"), B.mean_cumulants("b"))
    out = out.withColumns({"ci_low": F.col("diff") + B.offset_quantile(-S.Z975, *shape),
                           "ci_high": F.col("diff") + B.offset_quantile(S.Z975, *shape)})
    return out.select("region", "diff", "ci_low", "ci_high",
                      ((F.col("ci_low") > 0) | (F.col("ci_high") < 0)).alias("significant"))


def latency_rank_tests(spark: SparkSession, base: str) -> DataFrame:
    """Kruskal-Wallis of latency across device types with Bonferroni-corrected Dunn pairs."""
    s = read_table(spark, base, "device_sessions").select("device_type", "request_latency_ms")
    return ST.dunn_pairs(s, "device_type", "request_latency_ms")


def firmware_bytes_concentration(spark: SparkSession, base: str) -> DataFrame:
    """Per region: HHI of bytes across firmware, Gini of bytes across devices, top firmware."""
    from yardstick.session import checkpoint_dir

    checkpoint_dir(spark)
    # One scan: bytes per (region, firmware, device), written once, feeds both the
    # firmware shares and the per-device totals.
    s = read_table(spark, base, "device_sessions").groupBy("region", "firmware_version", "device_id").agg(
        F.sum("bytes_transferred").alias("bytes_transferred")).checkpoint()
    by_fw = s.groupBy("region", "firmware_version").agg(F.sum("bytes_transferred").cast("double").alias("b"))
    fw = by_fw.groupBy("region").agg(
        (F.sum(F.col("b") * F.col("b")) / F.pow(F.sum("b"), 2)).alias("hhi"),
        F.min_by("firmware_version", F.struct(-F.col("b"), F.col("firmware_version"))).alias("top_firmware"))
    per_device = s.groupBy("region", "device_id").agg(F.sum("bytes_transferred").cast("double").alias("x"))
    devices = per_device.groupBy("region").agg(F.count("*").alias("devices"))
    gini = C.gini(per_device, ["region"], "x")
    return devices.join(fw, "region").join(gini, "region").select("region", "devices", "hhi", "gini", "top_firmware")


FIRMWARE_BYTES_CONCENTRATION_SQL = """
WITH f AS (SELECT region, firmware_version, CAST(SUM(bytes_transferred) AS DOUBLE) AS b FROM device_sessions GROUP BY 1, 2),
h AS (SELECT region, SUM(b * b) / (SUM(b) * SUM(b)) AS hhi, arg_min(firmware_version, (-b, firmware_version)) AS top_firmware
      FROM f GROUP BY 1),
d AS (SELECT region, device_id, CAST(SUM(bytes_transferred) AS DOUBLE) AS x FROM device_sessions GROUP BY 1, 2),
r AS (SELECT region, x, row_number() OVER (PARTITION BY region ORDER BY x) AS i, COUNT(*) OVER (PARTITION BY region) AS n FROM d),
g AS (SELECT region, COUNT(*) AS devices, SUM((2 * i - n - 1) * x) / (ANY_VALUE(n) * SUM(x)) AS gini FROM r GROUP BY 1)
SELECT region, devices, CAST(hhi AS DOUBLE) AS hhi, gini, top_firmware FROM g JOIN h USING (region)
"""


def bytes_theil_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Theil index of bytes transferred across devices, with the unweighted mean
    of the regional indices (within) and the between-region part."""
    s = read_table(spark, base, "device_sessions")
    per_device = s.groupBy("region", "device_id").agg(F.sum("bytes_transferred").cast("double").alias("bytes"))
    return C.theil(per_device, [], "bytes", "region")


def cdn_latency_rank_sum(spark: SparkSession, base: str) -> DataFrame:
    """Mann-Whitney test of request latency on edge-a against edge-b per region
    (valid sessions), with the common-language effect size P(a > b)."""
    valid = valid_sessions(spark, base)
    return ST.rank_sum_test(valid, ["region"], "cdn", "request_latency_ms", "edge-a", "edge-b")


def buffering_levene_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Levene (median-centred) test that the per-session buffering ratio has the
    same spread across device types, per region (valid sessions)."""
    valid = valid_sessions(spark, base).withColumn(
        "buffering_ratio", F.col("buffer_ms") / (F.col("playback_ms") + 1e-6))
    return ST.levene_test(valid, ["region"], "device_type", "buffering_ratio")


def device_type_balance(spark: SparkSession, base: str) -> DataFrame:
    """Chi-square of session counts across device types against equal shares, per region."""
    return ST.goodness_of_fit(read_table(spark, base, "device_sessions"), ["region"], "device_type")


def _error_runs(spark: SparkSession, base: str) -> DataFrame:
    from yardstick.operators.timeseries import streaks

    s = read_table(spark, base, "device_sessions").select(
        "device_id", "started_at", "session_id",
        F.when(F.col("error_category").isNull(), F.lit("ok")).otherwise(F.lit("error")).alias("outcome"))
    return streaks(s, ["device_id"], ["started_at", "session_id"], "outcome")


def error_streak_summary(spark: SparkSession, base: str) -> DataFrame:
    """Runs of consecutive erroring or clean sessions per device, in start order:
    per outcome the number of runs, mean and longest length, and the most
    likely geometric run-length parameter."""
    from yardstick.operators.timeseries import streak_geometric_fit, streak_summary

    runs = _error_runs(spark, base).cache()
    summary = streak_summary(runs, [], "outcome")
    fit = streak_geometric_fit(runs, [], "outcome").drop("streaks")
    return summary.join(fit, "outcome")


def error_streak_transitions(spark: SparkSession, base: str) -> DataFrame:
    """How a run of erroring or clean sessions relates to the next run on the same
    device: counts per (outcome, length, next length) and the length correlation."""
    from yardstick.operators.timeseries import streak_transitions

    return streak_transitions(_error_runs(spark, base), ["device_id"], [], "outcome")


BYTES_THEIL_BY_REGION_SQL = """
WITH d AS (SELECT region, device_id, CAST(SUM(bytes_transferred) AS DOUBLE) AS x FROM device_sessions GROUP BY 1, 2),
p AS (SELECT * FROM d WHERE x > 0),
g AS (SELECT region, COUNT(*) AS n, SUM(x) AS s, SUM(x * ln(x)) AS sxl FROM p GROUP BY 1),
t AS (SELECT SUM(n) AS n, SUM(s) AS s, SUM(sxl) AS sxl, COUNT(*) AS groups,
             AVG(sxl / s - ln(s / n)) AS within FROM g)
SELECT t.n AS entities, t.groups, t.sxl / t.s - ln(t.s / t.n) AS theil, t.within,
       (SELECT SUM((g.s / t.s) * ln((g.s / g.n) / (t.s / t.n))) FROM g) AS "between"
FROM t
"""


ERROR_STREAK_SUMMARY_SQL = """
WITH s AS (SELECT device_id, started_at, session_id,
                  CASE WHEN error_category IS NULL THEN 'ok' ELSE 'error' END AS outcome FROM device_sessions),
c AS (SELECT *, CASE WHEN outcome IS DISTINCT FROM lag(outcome) OVER w THEN 1 ELSE 0 END AS new_run
      FROM s WINDOW w AS (PARTITION BY device_id ORDER BY started_at, session_id)),
r AS (SELECT *, SUM(new_run) OVER (PARTITION BY device_id ORDER BY started_at, session_id) AS run_id FROM c),
runs AS (SELECT device_id, run_id, ANY_VALUE(outcome) AS outcome, COUNT(*) AS length FROM r GROUP BY 1, 2),
summary AS (SELECT outcome, COUNT(*) AS streaks, AVG(length) AS mean_length, MAX(length) AS longest
            FROM runs GROUP BY 1),
hist AS (SELECT outcome, length, COUNT(*) AS c FROM runs GROUP BY 1, 2),
grid AS (SELECT round((i + 1) / 100.0, 6) AS p FROM range(99) t(i)),
ll AS (SELECT outcome, p,
              SUM(c * (ln(p) + (length - 1) * ln(1 - p))) - SUM(c) * ln(SUM(exp(ln(p) + (length - 1) * ln(1 - p))))
                AS log_likelihood
       FROM hist, grid GROUP BY 1, 2),
fit AS (SELECT outcome, arg_max(p, (log_likelihood, -p)) AS p_hat, MAX(log_likelihood) AS log_likelihood
        FROM ll GROUP BY 1)
SELECT summary.*, fit.p_hat, fit.log_likelihood FROM summary JOIN fit USING (outcome)
"""
