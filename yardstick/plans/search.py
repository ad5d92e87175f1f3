"""Search-experiment read-outs from query-level telemetry.

One row per search query, with the arm fixed per user.  Exact repeats
(rows sharing a query_id are copies) are kept once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardstick.operators import experiments as E
from yardstick.operators import statistics as ST
from yardstick.sources.tables import read_table

METRICS = ["dwell_time_seconds", "clicked", "reformulated", "abandoned"]
EXP = ["experiment_id"]


def telemetry(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "search_telemetry").dropDuplicates(["query_id"])


def _long(df: DataFrame, metrics=METRICS) -> DataFrame:
    return df.select("experiment_id", "treatment", *[F.col(m).cast("double") for m in metrics]).unpivot(
        ["experiment_id", "treatment"], metrics, "metric", "value")


WELCH_COLUMNS = ["n_control", "n_treatment", "diff", "t", "df", "p_value", "ci_low", "ci_high", "lift_pct", "verdict"]


def _welch_out(res: DataFrame, keys: list[str], cols=WELCH_COLUMNS) -> DataFrame:
    res = res.withColumnsRenamed({"n0": "n_control", "n1": "n_treatment"})
    return res.select(*keys, *[F.col(c) for c in cols])


def search_welch_test(spark: SparkSession, base: str) -> DataFrame:
    """Welch test of treatment against control per experiment and metric, with a verdict."""
    res = E.welch_test(_long(telemetry(spark, base)), ["experiment_id", "metric"], "treatment", "value")
    return _welch_out(res, ["experiment_id", "metric"])


def cuped_effect(spark: SparkSession, base: str) -> DataFrame:
    """CUPED-adjusted dwell-time effect using pre-experiment engagement."""
    res = E.cuped_effect(telemetry(spark, base), EXP, "treatment", "dwell_time_seconds", "pre_experiment_engagement")
    return res.select("experiment_id", "theta", "rho", "variance_reduction_pct", "weak_covariate",
                      "diff", "p_value", "ci_low", "ci_high")


def stratified_effect(spark: SparkSession, base: str) -> DataFrame:
    """Post-stratified dwell-time effect by user segment."""
    res = E.post_stratified_effect(telemetry(spark, base), EXP, "treatment", "dwell_time_seconds", "user_segment")
    return res.select("experiment_id", "strata_used", "effect", "se", "z", "p_value", "ci_low", "ci_high")


def regression_adjusted_effect(spark: SparkSession, base: str) -> DataFrame:
    """OLS treatment coefficient on dwell time controlling for pre-experiment engagement."""
    res = E.regression_adjusted_effect(telemetry(spark, base), EXP, "treatment", "dwell_time_seconds",
                                       "pre_experiment_engagement")
    return res.select("experiment_id", "n", "coef", "se", "t", "p_value", "ci_low", "ci_high")


def estimator_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Welch, CUPED, stratified and regression estimates side by side, from one read."""
    tel = telemetry(spark, base).cache()
    y, x = "dwell_time_seconds", "pre_experiment_engagement"
    welch = E.welch_test(tel, EXP, "treatment", y).select(
        "experiment_id", F.lit("welch").alias("estimator"), F.col("diff").alias("effect"), "ci_low", "ci_high", "p_value")
    cuped = E.cuped_effect(tel, EXP, "treatment", y, x).select(
        "experiment_id", F.lit("cuped").alias("estimator"), F.col("diff").alias("effect"), "ci_low", "ci_high", "p_value")
    strat = E.post_stratified_effect(tel, EXP, "treatment", y, "user_segment").select(
        "experiment_id", F.lit("stratified").alias("estimator"), "effect", "ci_low", "ci_high", "p_value")
    reg = E.regression_adjusted_effect(tel, EXP, "treatment", y, x).select(
        "experiment_id", F.lit("regression").alias("estimator"), F.col("coef").alias("effect"), "ci_low", "ci_high", "p_value")
    allrows = reduce(DataFrame.unionByName, [welch, cuped, strat, reg])
    allrows = allrows.withColumn("se", (F.col("ci_high") - F.col("ci_low")) / 3.92)
    base_se = allrows.where(F.col("estimator") == "welch").select("experiment_id", F.col("se").alias("_se_w"))
    out = allrows.join(base_se, "experiment_id", "left")
    out = out.withColumn("variance_reduction_pct", F.when(F.col("estimator") == "welch", F.lit(0.0)).otherwise(
        100.0 * (1 - F.try_divide(F.col("se") * F.col("se"), F.col("_se_w") * F.col("_se_w")))))
    return out.select("experiment_id", "estimator", "effect", "ci_low", "ci_high", "p_value", "se",
                      "variance_reduction_pct", (2.8 * F.col("se")).alias("mde"))


def write_estimator_comparison(spark: SparkSession, base: str, out_path: str) -> int:
    """Compute the four-estimator table from one read of the telemetry and write it as one table."""
    table = estimator_comparison(spark, base)
    table.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path).count()


def segment_effects(spark: SparkSession, base: str) -> DataFrame:
    """Welch test of dwell time within each user segment (groups with more than 10 rows per arm)."""
    res = E.welch_test(telemetry(spark, base), ["experiment_id", "user_segment"], "treatment", "dwell_time_seconds")
    res = res.where((F.col("n1") > 10) & (F.col("n0") > 10))
    return _welch_out(res, ["experiment_id", "user_segment"],
                      ["n_control", "n_treatment", "diff", "p_value", "ci_low", "ci_high", "verdict"])


def sequential_welch(spark: SparkSession, base: str) -> DataFrame:
    """Welch test on all data up to each experiment week."""
    res = E.sequential_welch(telemetry(spark, base), EXP, "week_number", "treatment", "dwell_time_seconds")
    return _welch_out(res, ["experiment_id", "week_number"], ["n_control", "n_treatment", "diff", "p_value"])


def novelty_decay(spark: SparkSession, base: str) -> DataFrame:
    """Decaying-curve fit of weekly dwell-time lifts and a novelty flag."""
    res = E.novelty_decay(telemetry(spark, base), EXP, "week_number", "treatment", "dwell_time_seconds")
    return res.select("experiment_id", "weeks", "a", "b", "k", "p_value", "novelty", "lasting_effect")


def early_stopping_bias(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative dwell-time lift minus the last week's lift."""
    return E.early_stopping_bias(telemetry(spark, base), EXP, "week_number", "treatment", "dwell_time_seconds")


EARLY_STOPPING_BIAS_SQL = """
WITH t AS (SELECT DISTINCT ON (query_id) * FROM search_telemetry WHERE dwell_time_seconds IS NOT NULL),
l AS (SELECT experiment_id, MAX(week_number) AS lw FROM t GROUP BY 1),
g AS (SELECT t.experiment_id,
             AVG(CASE WHEN treatment = 1 THEN dwell_time_seconds END) - AVG(CASE WHEN treatment = 0 THEN dwell_time_seconds END) AS cumulative_lift,
             AVG(CASE WHEN treatment = 1 AND week_number = lw THEN dwell_time_seconds END)
               - AVG(CASE WHEN treatment = 0 AND week_number = lw THEN dwell_time_seconds END) AS last_week_lift
      FROM t JOIN l USING (experiment_id) GROUP BY 1)
SELECT experiment_id, cumulative_lift, last_week_lift, cumulative_lift - last_week_lift AS bias FROM g
"""


def bootstrap_null_test(spark: SparkSession, base: str) -> DataFrame:
    """Bootstrap p-value of the dwell-time difference under a pooled null (5000 replicates)."""
    res = E.bootstrap_null_test(telemetry(spark, base), EXP, "treatment", "dwell_time_seconds")
    return res.select("experiment_id", "observed", "p_value")


def aa_calibration(spark: SparkSession, base: str) -> DataFrame:
    """False-positive rate of the Welch test over 1000 random halvings of each control group."""
    control = telemetry(spark, base).where(F.col("treatment") == 0)
    return E.aa_calibration(control, EXP, "query_id", "dwell_time_seconds", 1000)


def empirical_power(spark: SparkSession, base: str) -> DataFrame:
    """Share of 500 resamples (10,000 rows per arm) in which a 2% lift in dwell time is detected."""
    return E.empirical_power(telemetry(spark, base), EXP, "dwell_time_seconds", n=10000, lift=0.02, replicates=500)


def metric_health(spark: SparkSession, base: str) -> DataFrame:
    """Healthy, variance alarm or sensitivity alarm per experiment and metric.

    SENSITIVITY_ALARM when empirical power (10,000 rows per arm, 2% lift)
    is below 0.5; otherwise VARIANCE_ALARM when the detectable effect at
    that size exceeds 20% of the mean; otherwise HEALTHY.
    """
    long = _long(telemetry(spark, base)).where(F.col("value").isNotNull())
    keys = ["experiment_id", "metric"]
    mde = E.minimum_detectable_effect(long, keys, "value", sizes=(10000,))
    power = E.empirical_power(long, keys, "value", n=10000, lift=0.02, replicates=500)
    out = mde.join(power, keys)
    status = (F.when(F.col("power") < 0.5, "SENSITIVITY_ALARM")
              .when(F.col("mde") > 0.2 * F.col("mean"), "VARIANCE_ALARM").otherwise("HEALTHY"))
    return out.select(*keys, F.col("mde").alias("mde_absolute"),
                      F.coalesce(F.col("relative_mde"), F.lit(0.0)).alias("mde_relative"),
                      F.col("power").alias("empirical_power"), status.alias("status"),
                      (F.col("power") < 0.5).alias("degraded_sensitivity"))


CORRELATED = ["abandoned", "clicked", "dwell_time_seconds", "pre_experiment_engagement", "reformulated"]


def metric_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Pairwise Pearson r with t-test p, Bonferroni significance and redundancy."""
    tel = telemetry(spark, base).select(*[F.col(c).cast("double") for c in CORRELATED])
    return ST.pairwise_correlations(tel, CORRELATED, bonferroni_pairs=10, redundant_above=0.8)


def composite_metric_weights(spark: SparkSession, base: str) -> DataFrame:
    """Composite-metric weights from the first principal component of standardised metrics."""
    cols = ["clicked", "dwell_time_seconds", "reformulated", "abandoned"]
    tel = telemetry(spark, base).select(*[F.col(c).cast("double") for c in cols]).dropna()
    return ST.first_component_weights(tel, cols)


def variance_by_week(spark: SparkSession, base: str) -> DataFrame:
    """Sample variance of dwell time per experiment week."""
    tel = telemetry(spark, base).where(F.col("dwell_time_seconds").isNotNull())
    return tel.groupBy("experiment_id", "week_number").agg(
        F.count("*").alias("n"), F.var_samp("dwell_time_seconds").alias("variance"))


VARIANCE_BY_WEEK_SQL = """
WITH t AS (SELECT DISTINCT ON (query_id) * FROM search_telemetry WHERE dwell_time_seconds IS NOT NULL)
SELECT experiment_id, week_number, COUNT(*) AS n, var_samp(dwell_time_seconds) AS variance FROM t GROUP BY 1, 2
"""


def dwell_pooled_t_test(spark: SparkSession, base: str) -> DataFrame:
    """Equal-variance two-sample t test of dwell time, treatment against control,
    per search experiment, with Cohen's d on the pooled deviation."""
    rows = telemetry(spark, base).select("experiment_id", F.col("treatment").cast("string").alias("arm"),
                                          "dwell_time_seconds")
    return ST.pooled_t_test(rows, EXP, "arm", "dwell_time_seconds", "1", "0")


def dwell_rank_sum_test(spark: SparkSession, base: str) -> DataFrame:
    """Mann-Whitney test of dwell time, treatment against control, per search experiment."""
    rows = telemetry(spark, base).select("experiment_id", F.col("treatment").cast("string").alias("arm"),
                                          "dwell_time_seconds")
    return ST.rank_sum_test(rows, EXP, "arm", "dwell_time_seconds", "1", "0")


def dwell_normality(spark: SparkSession, base: str) -> DataFrame:
    """How far dwell time is from normal in each experiment arm: Kolmogorov-Smirnov
    distance of the standardised values from the standard normal."""
    rows = telemetry(spark, base)
    return ST.normality_check(rows, ["experiment_id", "treatment"], "dwell_time_seconds")


def dwell_qq_points(spark: SparkSession, base: str) -> DataFrame:
    """Normal Q-Q points of standardised dwell time per experiment arm, at 99 probabilities."""
    return ST.qq_points(telemetry(spark, base), ["experiment_id", "treatment"], "dwell_time_seconds", 99)
