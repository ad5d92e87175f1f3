"""Streaming ingestion and monitoring of the lending service's scoring log.

Each job reads its source table as a file stream (Kafka or another source can be swapped in through
``reader``), keeps its progress in a checkpoint folder, and writes each micro-batch to a folder of its own,
so replaying a batch after a restart changes nothing. Requests are told apart by their id against what is
stored of the same day, not by a watermark: no row is lost however late it comes, and the result does not
depend on how the source is cut into files.

``run_*`` functions take explicit output and checkpoint paths and can be
stopped and restarted at any point.  The query functions at the bottom run
a job to completion (``availableNow``) in a fresh folder under the session's
checkpoint directory and return its final table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardstick.operators import drift as DR
from yardstick.plans.scoring import (PREDICTION_COLUMNS, REFERENCE_END, _scored_with_features, feature_long, is_scored,
                                     with_prediction_columns)
from yardstick.session import run_folder
from yardstick.sources.batches import append_new, batch_days, is_folder, newest_versions, read_batches, write_batch
from yardstick.sources.schemas import DDL
from yardstick.sources.tables import table_path

FILES_PER_BATCH = 1000


def reader(spark: SparkSession, base: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A file stream over table ``name`` with its declared schema."""
    path = table_path(base, name)
    stream = spark.readStream.schema(DDL[name]).option("maxFilesPerTrigger", files_per_batch)
    if is_folder(spark, path):
        return stream.parquet(path)
    # A table stored as a single file: stream the matching file of its folder.
    return stream.option("basePath", base).option("pathGlobFilter", os.path.basename(path)).parquet(base)


def _start(rows: DataFrame, each, checkpoint: str, name: str, available_now: bool = True):
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return (rows.writeStream.foreachBatch(each).option("checkpointLocation", os.path.join(checkpoint, name))
            .trigger(**trigger).start())


def run_ingest(spark: SparkSession, base: str, out_path: str, quarantine_path: str, checkpoint: str,
               available_now: bool = True, files_per_batch: int = FILES_PER_BATCH):
    """Scored requests to ``out_path`` and failed requests to ``quarantine_path``, each request
    once, partitioned by created_day within each batch."""
    scored = F.coalesce(is_scored(), F.lit(False))

    def split(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        # No batch comes before the first one, so it needs no days to look for earlier copies in.
        days = batch_days(batch, "created_day") if batch_id else []
        append_new(batch.where(scored).select(*PREDICTION_COLUMNS), out_path, batch_id, "request_id", "created_day", days)
        append_new(batch.where(~scored).select(*PREDICTION_COLUMNS, "status_code"), quarantine_path, batch_id,
                   "request_id", "created_day", days)
        batch.unpersist()

    log = with_prediction_columns(reader(spark, base, "score_log", files_per_batch))
    return _start(log.select(*PREDICTION_COLUMNS, "status_code"), split, checkpoint, "ingest", available_now)


def logged_predictions(spark: SparkSession, path: str) -> DataFrame:
    """The scored requests that ``run_ingest`` has written."""
    log = with_prediction_columns(spark.createDataFrame([], DDL["score_log"])).select(*PREDICTION_COLUMNS)
    return read_batches(spark, path, log.schema).select(*PREDICTION_COLUMNS)


def run_label_join(spark: SparkSession, base: str, labels_path: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH):
    """The latest outcome per request of each batch of outcomes, to ``labels_path``."""
    def latest(batch: DataFrame, batch_id: int) -> None:
        write_batch(_latest_outcome(batch), labels_path, batch_id)

    return _start(reader(spark, base, "outcome_log", files_per_batch), latest, checkpoint, "labels")


def _latest_outcome(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("request_id").agg(
        F.max_by(F.struct("actual_default", "observed_at"), F.struct("observed_at", "actual_default")).alias("o")).select(
        "request_id", "o.actual_default", "o.observed_at")


def labelled_stream(spark: SparkSession, predictions_path: str, labels_path: str) -> DataFrame:
    """Logged predictions with their latest outcome so far, whichever of the two came first; outcomes for
    unknown requests are left out."""
    outcomes = read_batches(spark, labels_path, spark.createDataFrame([], DDL["outcome_log"]).schema)
    return logged_predictions(spark, predictions_path).join(_latest_outcome(outcomes), "request_id")


def _run_daily(requests: DataFrame, out_path: str, checkpoint: str, name: str, summarise):
    """Keep each request once and write ``summarise`` of all requests of every day that a batch touches."""
    store = os.path.join(out_path, "_requests")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        if days := append_new(batch, store, batch_id, "request_id", "created_day"):
            known = read_batches(batch.sparkSession, store, batch.schema, batch_id)
            write_batch(summarise(known.where(F.col("created_day").isin(days))), os.path.join(out_path, "daily"), batch_id)

    return _start(requests, refresh, checkpoint, name)


def run_service_metrics(spark: SparkSession, base: str, out_path: str, checkpoint: str, minutes: int = 5,
                        files_per_batch: int = FILES_PER_BATCH):
    """Tumbling windows of request rate, error rate, latency percentiles and deny share per role."""
    def windows(requests: DataFrame) -> DataFrame:
        found = requests.groupBy(F.window("created_at", f"{minutes} minutes").alias("w"), "model_role").agg(
            F.count("*").alias("requests"),
            F.avg((F.col("status_code") != 200).cast("double")).alias("error_rate"),
            F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], 10000).alias("q"),
            F.avg(F.when(F.col("decision").isNotNull(), (F.col("decision") == "deny").cast("double"))).alias("deny_share"))
        return found.select(F.col("w.start").alias("window_start"), "model_role", "requests", "error_rate",
                            F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"), F.col("q")[2].alias("p99_ms"),
                            "deny_share")

    log = reader(spark, base, "score_log", files_per_batch).select(
        "request_id", "created_at", "model_role", "status_code", "latency_ms", "decision", F.to_date("created_at").alias("created_day"))
    return _run_daily(log, out_path, checkpoint, "service", windows)


def run_window_drift(spark: SparkSession, base: str, out_path: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH):
    """Per daily window and feature, binned counts of the current stream against the reference deciles.

    Bin edges come from the static reference (the first 30 days) and are joined to each batch; PSI is
    computed from the final counts."""
    ref = feature_long(_scored_with_features(spark, base)).where(
        F.col("created_at") < F.lit(REFERENCE_END).cast("timestamp")).where(F.col("value").isNotNull())
    edges_path = os.path.join(out_path, "_reference_edges")
    DR.decile_edges(ref, ["feature"]).write.mode("overwrite").parquet(edges_path)
    edges = spark.read.parquet(edges_path)
    DR.binned_counts(ref, edges, ["feature"]).write.mode("overwrite").parquet(os.path.join(out_path, "_reference_counts"))

    def counts(requests: DataFrame) -> DataFrame:
        values = requests.select("created_day", F.explode("features").alias("feature", "value")).where(F.col("value").isNotNull())
        tagged = values.join(edges, "feature").withColumn("bin", DR.bin_index(F.col("value"), F.col("edges")))
        return tagged.groupBy(F.col("created_day").cast("timestamp").alias("window_start"), "feature").agg(
            F.count("*").alias("n"), *[F.count_if(F.col("bin") == b).alias(f"b{b}") for b in range(10)])

    log = reader(spark, base, "score_log", files_per_batch).where(is_scored()).select(
        "request_id", "features", F.to_date("created_at").alias("created_day"))
    return _run_daily(log, out_path, checkpoint, "drift", counts)


def window_psi(spark: SparkSession, out_path: str, min_rows: int = 50) -> DataFrame:
    """PSI per (window, feature) from the saved stream counts and reference counts."""
    counts = newest_versions(spark, os.path.join(out_path, "daily"), ["window_start", "feature"])
    edges = spark.read.parquet(os.path.join(out_path, "_reference_edges"))
    ref = spark.read.parquet(os.path.join(out_path, "_reference_counts"))
    cur = counts.where(F.col("n") >= min_rows).select(
        "window_start", "feature", F.explode(F.array(*[F.struct(F.lit(b).alias("bin"), F.col(f"b{b}").alias("c"))
                                                       for b in range(10)])).alias("x")).select("window_start", "feature", "x.*")
    cur = cur.join(edges, "feature").where(F.col("bin") <= F.size("edges") - 2).where(F.col("c") > 0).select(
        "window_start", "feature", "bin", "c")
    windows = counts.where(F.col("n") >= min_rows).select("window_start", "feature", "n")
    ref_w = windows.join(ref, "feature").select("window_start", "feature", "bin", "c")
    edges_w = windows.join(edges, "feature").select("window_start", "feature", "edges")
    psi = DR.psi_from_counts(ref_w, cur, edges_w, ["window_start", "feature"])
    return windows.join(psi, ["window_start", "feature"], "left").select(
        "window_start", "feature", "n", F.coalesce("psi", F.lit(0.0)).alias("psi"))


def ingest_score_stream(spark: SparkSession, base: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Run the ingest stream to completion in a fresh folder and return the logged predictions."""
    root = run_folder(spark, "ingest-score-stream")
    out = os.path.join(root, "scored")
    run_ingest(spark, base, out, os.path.join(root, "quarantine"), os.path.join(root, "_checkpoints"),
               files_per_batch=files_per_batch).awaitTermination()
    return logged_predictions(spark, out)


def stream_label_join(spark: SparkSession, base: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Run ingest and the label stream, returning predictions with their latest outcome."""
    root = run_folder(spark, "stream-label-join")
    predictions, labels, progress = (os.path.join(root, n) for n in ("scored", "labels", "_checkpoints"))
    running = [run_ingest(spark, base, predictions, os.path.join(root, "quarantine"), progress, files_per_batch=files_per_batch),
               run_label_join(spark, base, labels, progress, files_per_batch)]
    for query in running:
        query.awaitTermination()
    return labelled_stream(spark, predictions, labels).select(
        "request_id", "model_version", "default_prob", "decision", "actual_default", "observed_at",
        ((F.col("observed_at").cast("double") - F.col("created_at").cast("double")) / 86400.0).alias("label_delay_days"))


def stream_service_metrics(spark: SparkSession, base: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Run the service-metrics stream to completion and return the final windows."""
    root = run_folder(spark, "stream-service-metrics")
    out = os.path.join(root, "metrics")
    run_service_metrics(spark, base, out, os.path.join(root, "_checkpoints"), files_per_batch=files_per_batch).awaitTermination()
    return newest_versions(spark, os.path.join(out, "daily"), ["window_start", "model_role"])


def stream_window_drift(spark: SparkSession, base: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Run the daily drift stream to completion and return PSI per window and feature."""
    root = run_folder(spark, "stream-window-drift")
    out = os.path.join(root, "drift")
    run_window_drift(spark, base, out, os.path.join(root, "_checkpoints"), files_per_batch).awaitTermination()
    return window_psi(spark, out)


def _newest_features(rows: DataFrame) -> DataFrame:
    keys, values = ["applicant_id", "model_version"], ["request_id", "created_at", "features"]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct("created_at", "request_id")).alias("r")).select(*keys, "r.*")


def run_feature_state(spark: SparkSession, base: str, out_path: str, checkpoint: str, available_now: bool = True,
                      files_per_batch: int = FILES_PER_BATCH):
    """The newest scored feature vector per (applicant, model version) of each batch, to ``out_path``."""
    def newest(batch: DataFrame, batch_id: int) -> None:
        write_batch(_newest_features(batch), out_path, batch_id)

    log = reader(spark, base, "score_log", files_per_batch).where(F.col("status_code") == 200)
    return _start(log, newest, checkpoint, "feature_state", available_now)


def stream_feature_state(spark: SparkSession, base: str, ttl_seconds: int = 3600, late_seconds: int = 3600,
                         files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Run the feature stream to completion and return, per applicant and model version, the newest
    request with its expiry time, ``ttl_seconds`` after it was made, and whether it is still live
    (``latest``) or ``expired``: the clock is the newest request of all, less ``late_seconds`` for stragglers."""
    root = run_folder(spark, "stream-feature-state")
    out = os.path.join(root, "state")
    run_feature_state(spark, base, out, os.path.join(root, "_checkpoints"), files_per_batch=files_per_batch).awaitTermination()
    newest = _newest_features(spark.read.parquet(out))
    expires = F.col("created_at") + F.make_dt_interval(secs=F.lit(ttl_seconds))
    clock = newest.agg((F.max("created_at") - F.make_dt_interval(secs=F.lit(late_seconds))).alias("clock")).first()[0]
    return newest.select("applicant_id", "model_version", "request_id", "created_at", "features", expires.alias("expires_at"),
                         F.when(expires <= F.lit(clock), "expired").otherwise("latest").alias("status"))
