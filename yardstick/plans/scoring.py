"""Monitoring of the lending service's scoring log: logged predictions joined to
late outcomes, classification and ranking quality, fairness, drift,
concept drift, feature look-ups, retraining decisions and reason codes.

The batch functions here state each report over whole tables; the
streaming jobs in ``yardstick.streaming.score_stream`` produce the same
prediction and label tables incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardstick.functions import stats as S
from yardstick.operators import drift as DR
from yardstick.operators import evaluation as EV
from yardstick.operators.ranks import binary_auc
from yardstick.session import stored
from yardstick.sources.tables import read_table

MAP_FEATURES = ["fico_score", "dti", "annual_inc"]
PREDICTION_COLUMNS = ["request_id", "applicant_id", "model_version", "model_role", "default_prob", "decision",
                      "decision_threshold", "fico_score", "dti", "annual_inc", "home_ownership", "created_at", "created_day"]
REFERENCE_END = "2025-01-31"
# A logged decision counts as a predicted default only when it is an explicit denial.
def denied():
    return F.coalesce(F.col("decision") == "deny", F.lit(False))

CURRENT_START = "2025-03-02"


def is_scored():
    return (F.col("status_code") == 200) & F.col("default_prob").isNotNull()


def with_prediction_columns(log: DataFrame) -> DataFrame:
    return log.withColumns({**{f: F.col("features")[f] for f in MAP_FEATURES},
                            "created_day": F.to_date("created_at")})


def scored_requests(spark: SparkSession, base: str) -> DataFrame:
    """One row per successfully scored request (copies of a request_id once)."""
    log = read_table(spark, base, "score_log").dropDuplicates(["request_id"])
    return with_prediction_columns(log.where(is_scored())).select(*PREDICTION_COLUMNS)


def latest_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """The latest observed outcome per request (later corrections win)."""
    out = read_table(spark, base, "outcome_log")
    return out.groupBy("request_id").agg(
        F.max_by(F.struct("actual_default", "observed_at"), "observed_at").alias("o")).select(
        "request_id", "o.actual_default", "o.observed_at")


def labelled_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Scored requests with their latest outcome; unknown requests and unlabelled ones dropped."""
    preds = scored_requests(spark, base)
    return preds.join(latest_outcomes(spark, base), "request_id").withColumn(
        "label_delay_days", (F.col("observed_at").cast("double") - F.col("created_at").cast("double")) / 86400.0)


def stream_label_join_batch(spark: SparkSession, base: str) -> DataFrame:
    return labelled_predictions(spark, base).select(
        "request_id", "model_version", "default_prob", "decision", "actual_default", "observed_at", "label_delay_days")


LABELLED_SQL = """
WITH p AS (SELECT DISTINCT ON (request_id) * FROM score_log WHERE status_code = 200 AND default_prob IS NOT NULL),
o AS (SELECT request_id, arg_max(actual_default, observed_at) AS actual_default, MAX(observed_at) AS observed_at
      FROM outcome_log GROUP BY 1)
SELECT p.*, o.actual_default, o.observed_at,
       (epoch(o.observed_at) - epoch(p.created_at)) / 86400.0 AS label_delay_days
FROM p JOIN o USING (request_id)
"""

STREAM_LABEL_JOIN_SQL = f"""
SELECT request_id, model_version, default_prob, decision, actual_default, observed_at, label_delay_days FROM ({LABELLED_SQL})
"""

INGEST_SCORE_STREAM_SQL = """
SELECT request_id, applicant_id, model_version, model_role, default_prob, decision, decision_threshold,
       features['fico_score'] AS fico_score, features['dti'] AS dti, features['annual_inc'] AS annual_inc,
       home_ownership, created_at, CAST(created_at AS DATE) AS created_day
FROM (SELECT DISTINCT ON (request_id) * FROM score_log WHERE status_code = 200 AND default_prob IS NOT NULL)
"""


def model_classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Confusion counts and rates of logged decisions (deny = positive) per model version."""
    lab = labelled_predictions(spark, base)
    out = EV.confusion_metrics(lab, ["model_version"], "actual_default", denied())
    return out.select("model_version", "tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1")


MODEL_CLASSIFICATION_METRICS_SQL = f"""
WITH l AS ({LABELLED_SQL}),
c AS (SELECT model_version,
             COUNT(*) FILTER (WHERE decision = 'deny' AND actual_default = 1) AS tp,
             COUNT(*) FILTER (WHERE decision = 'deny' AND actual_default <> 1) AS fp,
             COUNT(*) FILTER (WHERE (decision IS DISTINCT FROM 'deny') AND actual_default <> 1) AS tn,
             COUNT(*) FILTER (WHERE (decision IS DISTINCT FROM 'deny') AND actual_default = 1) AS fn FROM l GROUP BY 1)
SELECT model_version, tp, fp, tn, fn,
       coalesce((tp + tn) / NULLIF(tp + fp + tn + fn, 0), 0.0) AS accuracy, coalesce(tp / NULLIF(tp + fp, 0), 0.0) AS precision,
       coalesce(tp / NULLIF(tp + fn, 0), 0.0) AS recall, coalesce(2 * tp / NULLIF(2 * tp + fp + fn, 0), 0.0) AS f1
FROM c
"""


def model_ranking_metrics(spark: SparkSession, base: str) -> DataFrame:
    """ROC AUC, average precision and Brier score of logged probabilities per model version."""
    return EV.ranking_metrics(labelled_predictions(spark, base), ["model_version"], "actual_default", "default_prob")


MODEL_RANKING_METRICS_SQL = f"""
WITH l AS ({LABELLED_SQL}),
s AS (SELECT model_version, default_prob AS s, SUM(actual_default) AS pos, SUM(1 - actual_default) AS neg FROM l GROUP BY 1, 2),
c AS (SELECT *, SUM(pos) OVER w AS pos_ge, SUM(neg) OVER w AS neg_ge,
             SUM(neg) OVER (PARTITION BY model_version ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS neg_below,
             SUM(pos) OVER (PARTITION BY model_version) AS P, SUM(neg) OVER (PARTITION BY model_version) AS Q
      FROM s WINDOW w AS (PARTITION BY model_version ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
a AS (SELECT model_version, SUM(pos / P * pos_ge / (pos_ge + neg_ge)) AS average_precision,
             CASE WHEN ANY_VALUE(P) > 0 AND ANY_VALUE(Q) > 0 THEN SUM(pos * (coalesce(neg_below, 0) + 0.5 * neg)) / (ANY_VALUE(P) * ANY_VALUE(Q)) END AS roc_auc
      FROM c GROUP BY 1),
b AS (SELECT model_version, COUNT(*) AS n, SUM(actual_default) AS positives, AVG(power(default_prob - actual_default, 2)) AS brier FROM l GROUP BY 1)
SELECT model_version, n, CAST(positives AS BIGINT) AS positives, roc_auc, average_precision, brier FROM b JOIN a USING (model_version)
"""


def threshold_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy, sensitivity, specificity, precision, F1 and cost at cuts 0.10..0.90, best cuts marked."""
    return EV.threshold_sweep(labelled_predictions(spark, base), "actual_default", "default_prob")


THRESHOLD_SWEEP_SQL = f"""
WITH l AS ({LABELLED_SQL}),
k AS (SELECT k FROM range(10, 91) t(k)),
c AS (SELECT k, COUNT(*) FILTER (WHERE default_prob >= k / 100.0 AND actual_default = 1) AS tp,
             COUNT(*) FILTER (WHERE default_prob >= k / 100.0 AND actual_default = 0) AS fp,
             COUNT(*) FILTER (WHERE default_prob < k / 100.0 AND actual_default = 0) AS tn,
             COUNT(*) FILTER (WHERE default_prob < k / 100.0 AND actual_default = 1) AS fn FROM k, l GROUP BY k),
m AS (SELECT k, round(k / 100.0, 2) AS cut, coalesce((tp + tn) / NULLIF(tp + fp + tn + fn, 0), 0.0) AS accuracy,
             coalesce(tp / NULLIF(tp + fn, 0), 0.0) AS sensitivity, coalesce(tn / NULLIF(tn + fp, 0), 0.0) AS specificity,
             coalesce(tp / NULLIF(tp + fp, 0), 0.0) AS precision, coalesce(2 * tp / NULLIF(2 * tp + fp + fn, 0), 0.0) AS f1,
             CAST(5 * fn + fp AS BIGINT) AS cost FROM c)
SELECT cut, accuracy, sensitivity, specificity, precision, f1, cost,
       row_number() OVER (ORDER BY f1 DESC, k) = 1 AS best_f1, row_number() OVER (ORDER BY cost, k) = 1 AS best_cost FROM m
"""


def calibration_table(spark: SparkSession, base: str) -> DataFrame:
    """Mean predicted probability against observed default rate in ten equal-width bins."""
    return EV.calibration_table(labelled_predictions(spark, base), ["model_version"], "actual_default", "default_prob")


CALIBRATION_TABLE_SQL = f"""
WITH l AS ({LABELLED_SQL}),
b AS (SELECT *, CAST(least(floor(default_prob * 10), 9) AS INTEGER) AS b0 FROM l),
c AS (SELECT *, CASE WHEN default_prob >= (b0 + 1) / 10.0 AND b0 < 9 THEN b0 + 1
                     WHEN default_prob < b0 / 10.0 THEN b0 - 1 ELSE b0 END AS bin FROM b)
SELECT model_version, CAST(bin AS INTEGER) AS bin, COUNT(*) AS n, AVG(default_prob) AS mean_prob,
       AVG(CAST(actual_default AS DOUBLE)) AS observed_rate FROM c GROUP BY 1, 2
"""


def group_fairness(spark: SparkSession, base: str) -> DataFrame:
    """Approval, error rates and AUC per home-ownership group, with parity and odds gaps."""
    return EV.group_fairness(labelled_predictions(spark, base), "home_ownership", "actual_default",
                             "default_prob", "decision_threshold")


def equalize_thresholds(spark: SparkSession, base: str) -> DataFrame:
    """Per home-ownership group, the cut whose approval rate is closest to the overall rate."""
    return EV.equalize_thresholds(scored_requests(spark, base), "home_ownership", "default_prob", "decision_threshold")


EQUALIZE_THRESHOLDS_SQL = f"""
WITH s AS ({INGEST_SCORE_STREAM_SQL}),
o AS (SELECT AVG(CASE WHEN default_prob < decision_threshold THEN 1.0 ELSE 0.0 END) AS overall_rate FROM s),
k AS (SELECT k FROM range(20, 81) t(k)),
r AS (SELECT home_ownership, k, AVG(CASE WHEN default_prob < k / 100.0 THEN 1.0 ELSE 0.0 END) AS approval_rate FROM s, k GROUP BY 1, 2)
SELECT home_ownership, round(arg_min(k, (abs(approval_rate - overall_rate), k)) / 100.0, 2) AS cut,
       arg_min(approval_rate, (abs(approval_rate - overall_rate), k)) AS approval_rate, ANY_VALUE(overall_rate) AS overall_rate
FROM r, o GROUP BY 1
"""


def feature_long(scored: DataFrame) -> DataFrame:
    """(request, created_at, feature, value) for every key of the feature map."""
    return scored.select("request_id", "created_at", F.explode("features").alias("feature", "value"))


def _scored_with_features(spark, base):
    log = read_table(spark, base, "score_log").dropDuplicates(["request_id"])
    return log.where(is_scored())


def feature_drift_psi(spark: SparkSession, base: str) -> DataFrame:
    """PSI, KS and Wasserstein drift of every model input, first 30 days against the last 30."""
    long = feature_long(_scored_with_features(spark, base))
    ref = long.where(F.col("created_at") < F.lit(REFERENCE_END).cast("timestamp"))
    cur = long.where(F.col("created_at") >= F.lit(CURRENT_START).cast("timestamp"))
    return DR.drift_report(ref, cur, ["feature"]).select(
        "feature", "n_ref", "n_cur", "psi", "ks", "p_value", "wasserstein", "drifted")


def concept_drift(spark: SparkSession, base: str, window: int = 500, min_rows: int = 50, limit: float = 0.03) -> DataFrame:
    """AUC of each version on its first and latest ``window`` labelled requests; drift when the drop exceeds ``limit``."""
    lab = labelled_predictions(spark, base).select("request_id", "model_version", "created_at", "default_prob", "actual_default")
    # Spark keeps only the first rows of each version before the shuffle, as the row number is limited.
    order, by = ["created_at", "request_id"], Window.partitionBy("model_version")
    first = lab.withColumn("_n", F.row_number().over(by.orderBy(*order))).where(F.col("_n") <= window)
    last = lab.withColumn("_n", F.row_number().over(by.orderBy(*[F.col(c).desc() for c in order]))).where(F.col("_n") <= window)
    base_auc = binary_auc(first, ["model_version"], "actual_default", "default_prob").withColumnRenamed("auc", "baseline_auc")
    cur_auc = binary_auc(last, ["model_version"], "actual_default", "default_prob").withColumnRenamed("auc", "current_auc")
    counts = lab.groupBy("model_version").agg(F.count("*").alias("labelled"))
    out = counts.join(base_auc, "model_version", "left").join(cur_auc, "model_version", "left")
    enough = (F.col("labelled") >= min_rows) & F.col("baseline_auc").isNotNull() & F.col("current_auc").isNotNull()
    out = out.select("model_version", "labelled", F.when(enough, F.col("baseline_auc")).alias("baseline_auc"),
                     F.when(enough, F.col("current_auc")).alias("current_auc"))
    out = out.withColumn("drop", F.col("baseline_auc") - F.col("current_auc"))
    return out.withColumn("drift", F.coalesce(F.col("drop") > limit, F.lit(False)))


def latest_applicant_features(spark: SparkSession, base: str, as_of: str = "2025-03-31 23:59:59",
                              ttl_seconds: int = 3600) -> DataFrame:
    """Newest unexpired feature vector per applicant and model version as of ``as_of``."""
    log = read_table(spark, base, "score_log").dropDuplicates(["request_id"]).where(F.col("status_code") == 200)
    t = F.lit(as_of).cast("timestamp")
    eligible = log.where(F.col("created_at") <= t)
    latest = eligible.groupBy("applicant_id", "model_version").agg(
        F.max_by(F.struct("request_id", "created_at", "features"), F.struct("created_at", "request_id")).alias("r"))
    out = latest.select("applicant_id", "model_version", "r.request_id", "r.created_at", "r.features")
    return out.where(F.col("created_at") > t - F.make_dt_interval(secs=F.lit(ttl_seconds)))


def retrain_decisions(spark: SparkSession, base: str, min_auc_gain: float = 0.005) -> DataFrame:
    """Per model version: retrain when its inputs drifted or its AUC dropped; promote a
    challenger when there is no champion or its current AUC beats the champion's by
    at least ``min_auc_gain``."""
    drift = feature_drift_psi(spark, base).agg(F.count_if("drifted").alias("drifted_features"),
                                              F.count("*").alias("checked_features"))
    concept = concept_drift(spark, base)
    roles = scored_requests(spark, base).groupBy("model_version").agg(F.max("model_role").alias("model_role"))
    table = concept.join(roles, "model_version").join(drift, F.lit(True))
    champ = table.where(F.col("model_role") == "champion").agg(F.max("current_auc").alias("champion_auc"))
    table = table.join(champ, F.lit(True), "left")
    retrain = (F.col("drifted_features") > 0) | F.col("drift")
    promote = (F.col("model_role") == "challenger") & (
        F.col("champion_auc").isNull() | (F.col("current_auc") - F.col("champion_auc") >= min_auc_gain))
    return table.select("model_version", "model_role", "drifted_features", "checked_features",
                        F.col("drift").alias("concept_drift"), "current_auc", "champion_auc",
                        retrain.alias("retrain"), F.coalesce(promote, F.lit(False)).alias("promote"))


# Readable wording for the first three reasons of a denial, by feature.
REASON_TEXT = {
    "fico_score": "Credit score", "dti": "Debt-to-income ratio", "annual_inc": "Annual income",
    "loan_amnt": "Requested amount", "int_rate": "Interest rate", "emp_length": "Employment length",
    "debt_burden": "Debt burden", "unemployment_rate": "Unemployment rate", "revol_util": "Revolving utilisation",
}


def _surrogate(spark: SparkSession, base: str):
    """Per model version, a linear surrogate of the logged log-odds on the model
    inputs (missing inputs at their mean), fitted by MLlib over all scored
    requests.  Returns (rows with filled inputs and means, coefficients, inputs)."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    log = _scored_with_features(spark, base)
    keys = sorted(REASON_TEXT)
    p = F.least(F.greatest(F.col("default_prob"), F.lit(1e-7)), F.lit(1 - 1e-7))
    wide = log.select("request_id", "applicant_id", "model_version", "decision", "created_at",
                      F.log(p / (1 - p)).alias("logit"), *[F.col("features")[k].alias(k) for k in keys])
    means = wide.groupBy("model_version").agg(*[F.coalesce(F.avg(k), F.lit(0.0)).alias(f"m_{k}") for k in keys])
    filled = wide.join(means, "model_version").select(
        "*", *[F.coalesce(F.col(k), F.col(f"m_{k}")).alias(f"f_{k}") for k in keys])
    # One surrogate per model version: the version list is model-sized.
    versions = [r[0] for r in means.select("model_version").collect()]
    coef_rows = []
    for v in versions:
        data = VectorAssembler(inputCols=[f"f_{k}" for k in keys], outputCol="x", handleInvalid="error").transform(
            filled.where(F.col("model_version") == v))
        model = LinearRegression(featuresCol="x", labelCol="logit", regParam=0.0, solver="normal").fit(data)
        coef_rows += [(v, k, float(c)) for k, c in zip(keys, model.coefficients)]
    coefs = spark.createDataFrame(coef_rows, "model_version string, feature string, coef double")
    return filled, coefs, keys


def reason_codes(spark: SparkSession, base: str, top: int = 5) -> DataFrame:
    """Top contributing features of each applicant's latest denial.

    Per model version, a linear surrogate of the logged log-odds on the
    model inputs is fitted over all scored requests (missing inputs at
    their mean); a feature's contribution is its coefficient times the
    applicant's deviation from the mean.  The ``top`` largest by magnitude
    are returned, the first three with readable wording.
    """
    filled, coefs, keys = _surrogate(spark, base)
    denials = filled.where(F.col("decision") == "deny")
    latest = denials.groupBy("applicant_id").agg(F.max_by("request_id", F.struct("created_at", "request_id")).alias("request_id"))
    rows = denials.join(latest, ["applicant_id", "request_id"])
    long = rows.select("applicant_id", "request_id", "model_version", F.explode(F.array(*[
        F.struct(F.lit(k).alias("feature"), F.col(k).alias("value"), (F.col(f"f_{k}") - F.col(f"m_{k}")).alias("dev"))
        for k in keys])).alias("f")).select("applicant_id", "request_id", "model_version", "f.*")
    contrib = long.join(coefs, ["model_version", "feature"]).withColumn("contribution", F.col("coef") * F.col("dev"))

    rank = Window.partitionBy("applicant_id").orderBy(F.abs("contribution").desc(), "feature")
    ranked = contrib.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= top)
    text = F.create_map(*[x for k, t in REASON_TEXT.items() for x in (F.lit(k), F.lit(t))])
    direction = F.when(F.col("contribution") > 0, " raised the risk").otherwise(" lowered the risk")
    reason = F.when(F.col("rank") <= 3, F.concat(F.element_at(text, F.col("feature")), direction))
    return ranked.select("applicant_id", "request_id", "model_version", F.col("rank").cast("int"), "feature", "value",
                         "contribution", reason.alias("reason"))


def metric_bootstrap_intervals(spark: SparkSession, base: str, replicates: int = 200, seed: int = 31) -> DataFrame:
    """Bootstrap 95% intervals of accuracy, precision, recall, F1, AUC and Brier per model version.

    Replicates carry Poisson(1) weights drawn from a hash of (seed, request,
    replicate); replicates with a single class are skipped.
    """
    lab = stored(labelled_predictions(spark, base).select(
        "request_id", "model_version", "default_prob", "actual_default", "decision", denied().alias("denied")), "labelled-predictions")
    metrics = ["accuracy", "precision", "recall", "f1", "auc", "brier"]
    long = EV.bootstrap_metrics(lab, "model_version", "request_id", "actual_default", "default_prob", "denied", replicates, seed) \
        .unpivot(["model_version", "r"], metrics, "metric", "v")
    point = EV.confusion_metrics(lab, ["model_version"], "actual_default", denied()) \
        .join(EV.ranking_metrics(lab, ["model_version"], "actual_default", "default_prob").select("model_version", F.col("roc_auc").alias("auc"), "brier"), "model_version") \
        .unpivot("model_version", metrics, "metric", "estimate")
    ci = long.groupBy("model_version", "metric").agg(F.count("*").alias("replicates"),
                                                     F.percentile("v", 0.025).alias("ci_low"), F.percentile("v", 0.975).alias("ci_high"))
    return point.join(ci, ["model_version", "metric"]).select("model_version", "metric", "estimate", "ci_low", "ci_high", "replicates")


def roc_pr_curves(spark: SparkSession, base: str) -> DataFrame:
    """ROC and precision-recall points at every distinct logged default
    probability per model version, with the Youden-best cut marked."""
    labelled = labelled_predictions(spark, base)
    return EV.roc_pr_curves(labelled, ["model_version"], "actual_default", "default_prob")


def probability_error_metrics(spark: SparkSession, base: str) -> DataFrame:
    """RMSE, MAE and squared correlation of logged default probabilities
    against observed defaults per model version."""
    labelled = labelled_predictions(spark, base)
    return EV.regression_metrics(labelled, ["model_version"], "actual_default", "default_prob")


def approval_disparity(spark: SparkSession, base: str, limit: float = 0.03) -> DataFrame:
    """Per model version and home-ownership group: approval rate and the approval
    rate of applicants who did not default, each against the largest group,
    flagged when a gap exceeds three points."""
    labelled = labelled_predictions(spark, base)
    approved = ~denied()
    rates = {"approval_rate": approved,
             "good_applicant_approval_rate": F.when(F.col("actual_default") == 0, approved)}
    return EV.disparity_vs_reference(labelled, ["model_version"], "home_ownership", rates, limit)


def reason_code_faithfulness(spark: SparkSession, base: str) -> DataFrame:
    """How faithful the reason-code contributions are to the logged model: per
    model version, the Spearman correlation between each request's summed
    contributions and its logged log-odds (probabilities clipped at 1e-7)."""
    from yardstick.operators.statistics import rank_correlation

    filled, coefs, keys = _surrogate(spark, base)
    wide = coefs.groupBy("model_version").pivot("feature", keys).agg(F.first("coef"))
    wide = wide.select("model_version", *[F.col(k).alias(f"c_{k}") for k in keys])
    total = sum((F.col(f"c_{k}") * (F.col(f"f_{k}") - F.col(f"m_{k}")) for k in keys[1:]),
                F.col(f"c_{keys[0]}") * (F.col(f"f_{keys[0]}") - F.col(f"m_{keys[0]}")))
    rows = filled.join(F.broadcast(wide), "model_version").select("model_version", "logit",
                                                                  total.alias("contribution_sum"))
    counts = rows.groupBy("model_version").agg(F.count("*").alias("requests"))
    return counts.join(rank_correlation(rows, ["model_version"], "contribution_sum", "logit"), "model_version")


PROBABILITY_ERROR_METRICS_SQL = f"""
SELECT model_version, COUNT(*) AS n, sqrt(AVG((default_prob - actual_default) ^ 2)) AS rmse,
       AVG(abs(default_prob - actual_default)) AS mae, corr(actual_default, default_prob) ^ 2 AS r2
FROM ({LABELLED_SQL}) WHERE default_prob IS NOT NULL AND actual_default IS NOT NULL GROUP BY 1
"""

ROC_PR_CURVES_SQL = f"""
WITH l AS (SELECT * FROM ({LABELLED_SQL}) WHERE default_prob IS NOT NULL AND actual_default IS NOT NULL),
v AS (SELECT model_version, default_prob AS cut, SUM(actual_default) AS pos, SUM(1 - actual_default) AS neg
      FROM l GROUP BY 1, 2),
c AS (SELECT model_version, cut,
             SUM(pos) OVER (PARTITION BY model_version ORDER BY cut DESC) AS tp,
             SUM(neg) OVER (PARTITION BY model_version ORDER BY cut DESC) AS fp,
             SUM(pos) OVER (PARTITION BY model_version) AS p_all, SUM(neg) OVER (PARTITION BY model_version) AS n_all
      FROM v),
m AS (SELECT model_version, cut, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
             CASE WHEN p_all > 0 THEN tp / p_all END AS sensitivity,
             1.0 - CASE WHEN n_all > 0 THEN fp / n_all END AS specificity,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision FROM c),
j AS (SELECT *, sensitivity + specificity - 1.0 AS youden_j FROM m)
SELECT j.*, j.cut = arg_max(j.cut, (j.youden_j, -j.cut)) OVER (PARTITION BY j.model_version) AS best FROM j
"""


APPROVAL_DISPARITY_SQL = f"""
WITH l AS (SELECT model_version, home_ownership, actual_default,
                  CASE WHEN coalesce(decision = 'deny', false) THEN 0.0 ELSE 1.0 END AS ok FROM ({LABELLED_SQL})),
g AS (SELECT model_version, home_ownership, COUNT(*) AS n, AVG(ok) AS approval_rate,
             AVG(CASE WHEN actual_default = 0 THEN ok END) AS good_applicant_approval_rate FROM l GROUP BY 1, 2),
r AS (SELECT model_version, arg_min(home_ownership, (-n, home_ownership)) AS reference_group FROM g GROUP BY 1),
j AS (SELECT g.*, r.reference_group, ref.approval_rate AS ra, ref.good_applicant_approval_rate AS rg
      FROM g JOIN r USING (model_version)
      JOIN g AS ref ON ref.model_version = g.model_version AND ref.home_ownership = r.reference_group)
SELECT model_version, home_ownership, n, reference_group,
       approval_rate, approval_rate - ra AS approval_rate_difference,
       CASE WHEN ra <> 0 THEN approval_rate / ra END AS approval_rate_ratio,
       good_applicant_approval_rate, good_applicant_approval_rate - rg AS good_applicant_approval_rate_difference,
       CASE WHEN rg <> 0 THEN good_applicant_approval_rate / rg END AS good_applicant_approval_rate_ratio,
       coalesce(abs(approval_rate - ra) > 0.03, false) OR coalesce(abs(good_applicant_approval_rate - rg) > 0.03, false)
         AS flagged
FROM j
"""


# Scoring-request contract: required inputs with their bounds, and defaults for
# optional inputs (as the scoring service declares them; extra inputs allowed).
REQUIRED_INPUTS = {
    "loan_amnt": lambda v: v > 0,
    "int_rate": lambda v: v > 0,
    "annual_inc": lambda v: v > 0,
    "dti": lambda v: v >= 0,
    "fico_score": lambda v: (v >= 300) & (v <= 850),
}
INPUT_DEFAULTS = {"revol_util": 50.0, "emp_length": 5.0, "unemployment_rate": 5.0}


def validated_requests(spark: SparkSession, base: str) -> DataFrame:
    """Every logged request (copies once) with its inputs checked against the
    scoring contract: filled inputs and the array of violated rules."""
    from yardstick.operators.quality import validate_records

    log = read_table(spark, base, "score_log").dropDuplicates(["request_id"])
    names = sorted(set(REQUIRED_INPUTS) | set(INPUT_DEFAULTS))
    fields = {n: F.col("features")[n] for n in names}
    return validate_records(log.select("request_id", "model_version", "status_code", "features"), fields,
                            REQUIRED_INPUTS, INPUT_DEFAULTS)


def score_request_validation(spark: SparkSession, base: str) -> DataFrame:
    """Per model version and status code: requests, how many the input contract
    accepts, and the count and share of each violated rule."""
    checked = validated_requests(spark, base)
    totals = checked.groupBy("model_version", "status_code").agg(
        F.count("*").alias("requests"), F.count_if(F.size("violations") == 0).alias("accepted"))
    rules = checked.select("model_version", "status_code", F.explode("violations").alias("rule")).groupBy(
        "model_version", "status_code", "rule").agg(F.count("*").alias("violations"))
    return totals.join(rules, ["model_version", "status_code"], "left").select(
        "model_version", "status_code", "requests", "accepted", "rule",
        F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
        F.coalesce(F.col("violations") / F.col("requests"), F.lit(0.0)).alias("share"))


def calibration_quantile_bins(spark: SparkSession, base: str) -> DataFrame:
    """Mean predicted default probability against observed default rate in ten
    equal-count bins of the logged probability per model version."""
    return EV.quantile_calibration_table(labelled_predictions(spark, base), ["model_version"], "actual_default",
                                         "default_prob")


CHALLENGER_SHARE = 0.2


def challenger_share_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Whether traffic reached the challenger at the planned 20%: per UTC day,
    requests, challenger requests and share, with a two-sided binomial
    (normal approximation) p-value against the plan, and the share a seeded
    hash router would have given the same requests."""
    log = read_table(spark, base, "score_log").dropDuplicates(["request_id"]).withColumn(
        "day", F.to_date("created_at"))
    routed = EV.route_traffic(log, "request_id", CHALLENGER_SHARE, "champion", "challenger")
    per = routed.groupBy("day").agg(
        F.count("*").alias("requests"), F.count_if(F.col("model_role") == "challenger").alias("challenger_requests"),
        F.avg((F.col("routed_version") == "challenger").cast("double")).alias("hash_router_share"))
    share = F.col("challenger_requests") / F.col("requests")
    z = (share - CHALLENGER_SHARE) / F.sqrt(F.lit(CHALLENGER_SHARE * (1 - CHALLENGER_SHARE)) / F.col("requests"))
    return per.select("day", "requests", "challenger_requests", share.alias("challenger_share"),
                      S.normal_two_sided_p(z).alias("p_value"), "hash_router_share")


CALIBRATION_QUANTILE_BINS_SQL = f"""
WITH l AS (SELECT * FROM ({LABELLED_SQL}) WHERE default_prob IS NOT NULL),
e AS (SELECT model_version, quantile_cont(default_prob, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
      FROM l GROUP BY 1)
SELECT model_version, CAST(len(list_filter(edges, lambda x: x <= default_prob)) AS INTEGER) AS bin, COUNT(*) AS n,
       MIN(default_prob) AS bin_low, MAX(default_prob) AS bin_high, AVG(default_prob) AS mean_prob,
       AVG(CAST(actual_default AS DOUBLE)) AS observed_rate
FROM l JOIN e USING (model_version) GROUP BY 1, 2
"""


def feature_drift_psi_equal_width(spark: SparkSession, base: str) -> DataFrame:
    """PSI of every model input, first 30 days against the last 30, over ten
    equal-width bins of the pooled range (a second binning next to the
    reference-decile PSI), flagged above 0.2."""
    long = feature_long(_scored_with_features(spark, base))
    ref = long.where(F.col("created_at") < F.lit(REFERENCE_END).cast("timestamp"))
    cur = long.where(F.col("created_at") >= F.lit(CURRENT_START).cast("timestamp"))
    psi = DR.psi_equal_width(ref, cur, ["feature"], "value", 10)
    return psi.withColumn("drifted", F.col("psi") > 0.2)
