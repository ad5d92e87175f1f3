"""Consumer-lending jobs: the cleaned loan book, macro indicators, features,
the default model and loan-book statistics."""

from __future__ import annotations

import os
import statistics

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardstick.functions import stats as S
from yardstick.operators import features as FE
from yardstick.operators import modelling as M
from yardstick.operators import quality as Q
from yardstick.operators import statistics as ST
from yardstick.operators.oversampling import oversample_between_neighbours
from yardstick.operators.ranks import average_ranks, exact_quantiles
from yardstick.session import checkpoint_dir
from yardstick.sources.tables import read_table


def loans_raw(spark, base):
    return read_table(spark, base, "loan_applications")


def clean_loan_book(spark: SparkSession, base: str) -> DataFrame:
    """Resolved loans with typed origination columns and a default label."""
    return FE.clean_loans(loans_raw(spark, base))


def write_clean_loan_book(spark: SparkSession, base: str, out_path: str) -> dict[str, int]:
    """Write the cleaned book as Parquet; report rows kept and unresolved rows removed."""
    typed = FE.typed_loans(loans_raw(spark, base)).select("resolved").groupBy().agg(
        F.count_if("resolved").alias("kept"), F.count_if(~F.col("resolved")).alias("removed_unresolved")).first()
    clean_loan_book(spark, base).write.mode("overwrite").parquet(out_path)
    return {"kept": typed["kept"], "removed_unresolved": typed["removed_unresolved"]}


_LOANS_SQL = """
WITH l AS (SELECT DISTINCT ON (id) * FROM loan_applications),
t AS (SELECT *, CASE WHEN starts_with(loan_status, 'Does not meet the credit policy. Status:')
                     THEN substr(loan_status, 41) ELSE loan_status END AS core FROM l)
SELECT id, applicant_id, CAST(try_strptime('01-' || trim(issue_d), '%d-%b-%Y') AS DATE) AS issue_month, loan_amnt,
       CAST(regexp_extract(term, '([0-9]+)', 1) AS INTEGER) AS term_months,
       TRY_CAST(regexp_extract(int_rate, '^\\s*(-?[0-9]*\\.?[0-9]+)', 1) AS DOUBLE) AS int_rate, installment,
       CAST(instr('ABCDEFG', grade) - 1 AS INTEGER) AS grade_enc,
       CAST((instr('ABCDEFG', substr(sub_grade, 1, 1)) - 1) * 5 + CAST(substr(sub_grade, 2, 1) AS INTEGER) - 1 AS INTEGER) AS sub_grade_enc,
       CAST(CASE WHEN trim(emp_length) LIKE '<%' THEN 0
                 WHEN regexp_matches(trim(emp_length), '^[0-9]+\\+') THEN CAST(regexp_extract(trim(emp_length), '^([0-9]+)', 1) AS INTEGER) + 1
                 WHEN regexp_matches(trim(emp_length), '^[0-9]+ years?$') THEN CAST(regexp_extract(trim(emp_length), '^([0-9]+)', 1) AS INTEGER)
            END AS INTEGER) AS emp_years,
       home_ownership, annual_inc, verification_status, purpose, addr_state, dti,
       (fico_range_low + fico_range_high) / 2 AS fico_score,
       TRY_CAST(regexp_extract(revol_util, '^\\s*(-?[0-9]*\\.?[0-9]+)', 1) AS DOUBLE) AS revol_util,
       CASE WHEN ends_with(loan_status, 'Fully Paid') THEN 0 ELSE 1 END AS defaulted
FROM t WHERE core IN ('Fully Paid', 'Charged Off', 'Default')
"""

CLEAN_LOAN_BOOK_SQL = _LOANS_SQL


def macro_indicators_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Unemployment, CPI and the policy rate as known one month after observation."""
    return FE.monthly_indicators(read_table(spark, base, "macro_series"))


_MACRO_SQL = """
WITH v AS (SELECT series_id, CAST(date_trunc('month', obs_date) AS DATE) AS m, arg_max(value, realtime_start) AS value
           FROM macro_series WHERE value IS NOT NULL AND series_id IN ('UNRATE', 'CPIAUCSL', 'FEDFUNDS') GROUP BY 1, 2),
w AS (SELECT CAST(m + INTERVAL 1 MONTH AS DATE) AS month,
             MAX(CASE WHEN series_id = 'UNRATE' THEN value END) AS unemployment_rate,
             MAX(CASE WHEN series_id = 'CPIAUCSL' THEN value END) AS cpi,
             MAX(CASE WHEN series_id = 'FEDFUNDS' THEN value END) AS fed_funds_rate FROM v GROUP BY 1),
o AS (SELECT w.month, w.unemployment_rate, w.cpi, w.fed_funds_rate,
             w.unemployment_rate - p.unemployment_rate AS unemployment_mom_change,
             100.0 * (w.cpi / y.cpi - 1) AS cpi_yoy_pct
      FROM w LEFT JOIN w p ON p.month = CAST(w.month - INTERVAL 1 MONTH AS DATE)
             LEFT JOIN w y ON y.month = CAST(w.month - INTERVAL 12 MONTH AS DATE))
SELECT * FROM o WHERE unemployment_rate IS NOT NULL AND cpi IS NOT NULL AND fed_funds_rate IS NOT NULL
  AND unemployment_mom_change IS NOT NULL AND cpi_yoy_pct IS NOT NULL
"""

MACRO_INDICATORS_MONTHLY_SQL = _MACRO_SQL


def _joined_loans(spark, base):
    return FE.point_in_time_join(clean_loan_book(spark, base), macro_indicators_monthly(spark, base))


def loan_features_point_in_time(spark: SparkSession, base: str) -> DataFrame:
    """Model feature table: cleaned loans with lagged indicators and derived risk features."""
    joined = _joined_loans(spark, base)
    model = FE.feature_pipeline().fit(joined)
    return model.transform(joined).select(*FE.FEATURE_COLUMNS)


def write_loan_features(spark: SparkSession, base: str, model_path: str, table_path: str) -> int:
    """Fit the feature pipeline, save it, and write the feature table with the saved pipeline."""
    from pyspark.ml import PipelineModel
    joined = _joined_loans(spark, base)
    FE.feature_pipeline().fit(joined).write().overwrite().save(model_path)
    PipelineModel.load(model_path).transform(joined).select(*FE.FEATURE_COLUMNS) \
        .write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path).count()


LOAN_FEATURES_POINT_IN_TIME_SQL = f"""
WITH l AS ({_LOANS_SQL}), m AS ({_MACRO_SQL}),
j AS (SELECT l.*, m.unemployment_rate, m.cpi, m.fed_funds_rate, m.cpi_yoy_pct FROM l JOIN m ON l.issue_month = m.month),
med AS (SELECT median(annual_inc) AS mi FROM j),
f AS (SELECT j.*, CASE WHEN coalesce(annual_inc, mi) / 12.0 = 0 THEN 1.0 ELSE coalesce(annual_inc, mi) / 12.0 END AS inc FROM j, med)
SELECT id, issue_month,
       CASE WHEN installment / inc IS NULL THEN NULL ELSE least(greatest(installment / inc, 0.0), 5.0) END AS debt_burden,
       dti * coalesce(unemployment_rate, 5.0) AS dti_x_unemployment,
       CAST(CASE WHEN fico_score >= 0 AND fico_score <= 579 THEN 0 WHEN fico_score > 579 AND fico_score <= 619 THEN 1
                 WHEN fico_score > 619 AND fico_score <= 659 THEN 2 WHEN fico_score > 659 AND fico_score <= 699 THEN 3
                 WHEN fico_score > 699 AND fico_score <= 739 THEN 4 WHEN fico_score > 739 AND fico_score <= 779 THEN 5
                 WHEN fico_score > 779 AND fico_score <= 850 THEN 6 END AS INTEGER) AS fico_bucket,
       least(1.0, coalesce(least(greatest(emp_years, 0), 10), 0) / 10.0
                  + CASE WHEN verification_status = 'Verified' THEN 0.15 ELSE 0.0 END) AS employment_stability,
       CASE WHEN fed_funds_rate < 1 THEN 1 ELSE 0 END AS low_rate, CASE WHEN fed_funds_rate > 4 THEN 1 ELSE 0 END AS high_rate,
       CASE WHEN unemployment_rate > 7 THEN 1 ELSE 0 END AS high_unemployment,
       CASE WHEN cpi_yoy_pct > 5 THEN 1 ELSE 0 END AS high_inflation, defaulted
FROM f
"""

MODEL_NUMERIC = ["loan_amnt", "term_months", "int_rate", "installment", "grade_enc", "sub_grade_enc", "emp_years",
                 "annual_inc", "dti", "fico_score", "revol_util", "debt_burden", "dti_x_unemployment", "fico_bucket",
                 "employment_stability", "low_rate", "high_rate", "high_unemployment", "high_inflation",
                 "unemployment_rate", "cpi", "fed_funds_rate", "unemployment_mom_change", "cpi_yoy_pct"]


def model_table(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned loans, lagged indicators and features, split chronologically (85% train)."""
    joined = _joined_loans(spark, base)
    split = M.chronological_split(joined, ["issue_month", "id"], 0.85)
    # The burden median is fitted on training rows only and reused for the test rows.
    pipe = FE.feature_pipeline().fit(split.where("is_train"))
    return pipe.transform(split)


def train_and_score(spark: SparkSession, base: str, model_path: str | None = None) -> tuple[DataFrame, M.StackedEnsemble]:
    table = model_table(spark, base).select("id", "defaulted", "is_train", *[F.col(c).cast("double") for c in MODEL_NUMERIC])
    checkpoint_dir(spark)
    table = table.checkpoint()
    model = M.StackedEnsemble.fit(table.where("is_train"), MODEL_NUMERIC, "defaulted", "id")
    if model_path:
        model.save(model_path)
        model = M.StackedEnsemble.load(model_path)
    test = table.where(~F.col("is_train"))
    scored = model.predict(test, "id").join(test.select("id", "defaulted"), "id")
    return scored.select("id", "default_prob", "defaulted"), model


def train_default_model(spark: SparkSession, base: str) -> DataFrame:
    """Stacked default model trained on the earliest 85% of loans; scores of the later 15%."""
    checkpoint_dir(spark)
    scored, _ = train_and_score(spark, base)
    return scored


def run_default_model(spark: SparkSession, base: str, out_dir: str) -> dict:
    """Train, save the model under ``out_dir``/model, write test scores and test metrics."""
    checkpoint_dir(spark)
    scored, _ = train_and_score(spark, base, os.path.join(out_dir, "model"))
    scored.write.mode("overwrite").parquet(os.path.join(out_dir, "test_scores"))
    saved = spark.read.parquet(os.path.join(out_dir, "test_scores"))
    metrics = {"test_rows": saved.count(), "roc_auc": M.auc(saved, "defaulted", "default_prob")}
    spark.createDataFrame([metrics]).write.mode("overwrite").json(os.path.join(out_dir, "test_metrics"))
    return metrics


def stratified_folds(spark: SparkSession, base: str) -> DataFrame:
    """Five folds over resolved loans keeping default shares (hash order, round-robin)."""
    loans = clean_loan_book(spark, base).select("id", "defaulted")
    return M.stratified_folds(loans, "defaulted", "id", 5).select("id", "defaulted", "fold")


def cross_validate_models(spark: SparkSession, base: str) -> DataFrame:
    """Stratified five-fold ROC AUC of a grid of default classifiers on the cleaned loans."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
    from pyspark.ml.tuning import ParamGridBuilder

    cols = ["loan_amnt", "term_months", "int_rate", "installment", "grade_enc", "sub_grade_enc", "emp_years",
            "annual_inc", "dti", "fico_score", "revol_util"]
    loans = clean_loan_book(spark, base).select("id", F.col("defaulted").cast("double"), *[F.col(c).cast("double") for c in cols])
    prepare = Pipeline(stages=[Imputer(inputCols=cols, outputCols=[f"_i_{c}" for c in cols], strategy="median"),
                               VectorAssembler(inputCols=[f"_i_{c}" for c in cols], outputCol="features"),
                               StandardScaler(inputCol="features", outputCol="_z", withMean=True)])
    lr = LogisticRegression(featuresCol="_z", labelCol="defaulted", maxIter=50)
    tree = DecisionTreeClassifier(featuresCol="features", labelCol="defaulted", seed=3)
    forest = RandomForestClassifier(featuresCol="features", labelCol="defaulted", numTrees=20, seed=3)
    specs = [("logistic", lr, ParamGridBuilder().addGrid(lr.regParam, [0.0, 0.01, 0.1]).build()),
             ("decision_tree", tree, ParamGridBuilder().addGrid(tree.maxDepth, [3, 5]).build()),
             ("random_forest", forest, ParamGridBuilder().addGrid(forest.maxDepth, [4, 6]).build())]
    evaluator = BinaryClassificationEvaluator(labelCol="defaulted", metricName="areaUnderROC")
    found = iter(M.cross_validate(M.stratified_folds(loans, "defaulted", "id", 5), prepare,
                                  [est.copy(pm) for _, est, grid in specs for pm in grid], evaluator, "id"))
    rows = []
    for name, _, grid in specs:
        metrics = [next(found) for _ in grid]
        means = [sum(m) / len(m) for m in metrics]
        best = max(range(len(grid)), key=means.__getitem__)
        for i, pm in enumerate(grid):
            params = ", ".join(f"{p.name}={v}" for p, v in pm.items())
            rows.append((name, params, means[i], statistics.pstdev(metrics[i]), i == best))
    return spark.createDataFrame(rows, "model string, params string, mean_auc double, std_auc double, best boolean")


def _title(col):
    words = F.split(F.regexp_replace(F.trim(F.col(col)), r"\s+", " "), " ")
    return F.array_join(F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substr(w, F.lit(2))))), " ")


def clean_job_titles(spark: SparkSession, base: str, min_loans: int = 200) -> DataFrame:
    """Normalised employment titles; titles with fewer than ``min_loans`` loans merge into Other."""
    loans = loans_raw(spark, base).dropDuplicates(["id"])
    t = _title("emp_title")
    titled = loans.select(F.when(F.col("emp_title").isNull() | (F.trim("emp_title") == ""), F.lit("Unknown"))
                          .otherwise(t).alias("title"))
    counts = titled.groupBy("title").agg(F.count("*").alias("loans"))
    merged = counts.select(F.when(F.col("loans") < min_loans, F.lit("Other")).otherwise(F.col("title")).alias("title"), "loans")
    return merged.groupBy("title").agg(F.sum("loans").cast("bigint").alias("loans"))


CLEAN_JOB_TITLES_SQL = """
WITH l AS (SELECT DISTINCT ON (id) * FROM loan_applications),
t AS (SELECT CASE WHEN emp_title IS NULL OR trim(emp_title) = '' THEN 'Unknown' ELSE
        array_to_string(list_transform(string_split(regexp_replace(trim(emp_title), '\\s+', ' ', 'g'), ' '),
                                       lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ') END AS title FROM l),
c AS (SELECT title, COUNT(*) AS loans FROM t GROUP BY 1)
SELECT CASE WHEN loans < 200 THEN 'Other' ELSE title END AS title, CAST(SUM(loans) AS BIGINT) AS loans FROM c GROUP BY 1
"""


def loan_missing_profile(spark: SparkSession, base: str) -> DataFrame:
    """Missing count and percent per column of the raw loan book, plus rows with any gap."""
    return Q.missing_profile(loans_raw(spark, base))


_LOAN_COLS = ["id", "applicant_id", "issue_d", "loan_amnt", "funded_amnt", "term", "int_rate", "installment", "grade",
              "sub_grade", "emp_title", "emp_length", "home_ownership", "annual_inc", "verification_status",
              "loan_status", "purpose", "addr_state", "dti", "fico_range_low", "fico_range_high", "revol_util",
              "earliest_cr_line", "application_type"]

LOAN_MISSING_PROFILE_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS \"column\", COUNT(*) FILTER (WHERE {c} IS NULL) AS missing, "
     f"100.0 * COUNT(*) FILTER (WHERE {c} IS NULL) / COUNT(*) AS missing_pct FROM loan_applications" for c in _LOAN_COLS]
    + ["SELECT '*any*', COUNT(*) FILTER (WHERE " + " OR ".join(f"{c} IS NULL" for c in _LOAN_COLS)
       + "), 100.0 * COUNT(*) FILTER (WHERE " + " OR ".join(f"{c} IS NULL" for c in _LOAN_COLS)
       + ") / COUNT(*) FROM loan_applications"])


def loan_describe_by_grade(spark: SparkSession, base: str) -> DataFrame:
    """Summary statistics of amount, income, debt ratio and rate per grade (all statuses)."""
    typed = FE.typed_loans(loans_raw(spark, base)).select(
        "grade", F.col("loan_amnt").cast("double"), "annual_inc", "dti", F.col("int_rate_num").alias("int_rate"))
    return ST.describe(typed, ["grade"], ["loan_amnt", "annual_inc", "dti", "int_rate"])


LOAN_DESCRIBE_BY_GRADE_SQL = """
WITH l AS (SELECT DISTINCT ON (id) * FROM loan_applications),
v AS (UNPIVOT (SELECT grade, CAST(loan_amnt AS DOUBLE) AS loan_amnt, annual_inc, dti,
                      TRY_CAST(regexp_extract(int_rate, '^\\s*(-?[0-9]*\\.?[0-9]+)', 1) AS DOUBLE) AS int_rate FROM l)
      ON loan_amnt, annual_inc, dti, int_rate INTO NAME variable VALUE value),
m AS (SELECT grade, variable, value, AVG(value) OVER (PARTITION BY grade, variable) AS mu FROM v WHERE value IS NOT NULL)
SELECT grade, variable, COUNT(*) AS count, AVG(value) AS mean, stddev_samp(value) AS std, MIN(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75,
       MAX(value) AS max,
       AVG(power(value - mu, 3)) / power(AVG(power(value - mu, 2)), 1.5) AS skewness,
       AVG(power(value - mu, 4)) / power(AVG(power(value - mu, 2)), 2) - 3 AS kurtosis
FROM m GROUP BY 1, 2
"""


def income_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Loans whose income lies strictly outside the 1.5·IQR fences of their grade."""
    loans = loans_raw(spark, base).dropDuplicates(["id"]).select("id", "grade", "annual_inc").where(
        F.col("annual_inc").isNotNull())
    q = exact_quantiles(loans, ["grade"], "annual_inc", {"q1": 0.25, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    fences = q.select("grade", (F.col("q1") - 1.5 * iqr).alias("lower_fence"), (F.col("q3") + 1.5 * iqr).alias("upper_fence"))
    out = loans.join(fences, "grade").where(
        (F.col("annual_inc") < F.col("lower_fence")) | (F.col("annual_inc") > F.col("upper_fence")))
    return out.select("id", "grade", "annual_inc", "lower_fence", "upper_fence")


INCOME_OUTLIERS_SQL = """
WITH l AS (SELECT DISTINCT ON (id) id, grade, annual_inc FROM loan_applications WHERE annual_inc IS NOT NULL),
q AS (SELECT grade, quantile_cont(annual_inc, 0.25) AS q1, quantile_cont(annual_inc, 0.75) AS q3 FROM l GROUP BY 1),
f AS (SELECT grade, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT id, grade, annual_inc, lower_fence, upper_fence FROM l JOIN f USING (grade)
WHERE annual_inc < lower_fence OR annual_inc > upper_fence
"""

PREDICTORS = ["loan_amnt", "int_rate", "installment", "annual_inc", "dti", "fico_score", "revol_util", "emp_years"]


def loan_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Pearson and Spearman correlation of numeric loan columns with the default label."""
    loans = clean_loan_book(spark, base).select("defaulted", *[F.col(c).cast("double") for c in PREDICTORS])
    long = loans.unpivot("defaulted", PREDICTORS, "predictor", "x").where(F.col("x").isNotNull()) \
        .withColumn("y", F.col("defaulted").cast("double"))
    rx = average_ranks(long, ["predictor"], "x").select("predictor", "x", F.col("avg_rank").alias("rx"))
    ry = average_ranks(long, ["predictor"], "y").select("predictor", "y", F.col("avg_rank").alias("ry"))
    ranked = long.join(rx, ["predictor", "x"]).join(ry, ["predictor", "y"])
    out = ranked.groupBy("predictor").agg(F.count("*").alias("n"), F.corr("x", "y").alias("pearson"),
                                          F.corr("rx", "ry").alias("spearman"))
    from pyspark.sql import Window
    order = Window.orderBy(F.abs(F.col("pearson")).desc_nulls_last(), "predictor")
    # One row per predictor, so this ranking window is tiny.
    return out.withColumn("rank", F.row_number().over(order))


LOAN_CORRELATIONS_SQL = f"""
WITH l AS ({_LOANS_SQL}),
v AS (UNPIVOT (SELECT defaulted, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in PREDICTORS)} FROM l)
      ON {", ".join(PREDICTORS)} INTO NAME predictor VALUE x),
r AS (SELECT predictor, x, CAST(defaulted AS DOUBLE) AS y,
             rank() OVER (PARTITION BY predictor ORDER BY x) + (COUNT(*) OVER (PARTITION BY predictor, x) - 1) / 2.0 AS rx,
             rank() OVER (PARTITION BY predictor ORDER BY defaulted) + (COUNT(*) OVER (PARTITION BY predictor, defaulted) - 1) / 2.0 AS ry
      FROM v WHERE x IS NOT NULL),
g AS (SELECT predictor, COUNT(*) AS n, corr(x, y) AS pearson, corr(rx, ry) AS spearman FROM r GROUP BY 1)
SELECT predictor, n, pearson, spearman,
       CAST(row_number() OVER (ORDER BY abs(pearson) DESC NULLS LAST, predictor) AS INTEGER) AS rank FROM g
"""


def default_independence_tests(spark: SparkSession, base: str) -> DataFrame:
    """Chi-square independence of default against home ownership, purpose and term, with Cramér's V."""
    loans = clean_loan_book(spark, base).cache()
    parts = []
    for factor in ("home_ownership", "purpose", "term_months"):
        res = ST.contingency_test(loans.select(F.col(factor).cast("string").alias(factor), "defaulted"), factor, "defaulted")
        parts.append(res.select(F.lit(factor).alias("factor"), "chi_square", "df", "p_value", "cramers_v"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rate_anova_by_grade(spark: SparkSession, base: str) -> DataFrame:
    """One-way ANOVA and Kruskal-Wallis of the interest rate across grades."""
    loans = FE.typed_loans(loans_raw(spark, base)).select("grade", F.col("int_rate_num").alias("int_rate"))
    return ST.one_way_anova(loans, "grade", "int_rate").unionByName(ST.kruskal_wallis(loans, "grade", "int_rate"))


def default_odds_ratios(spark: SparkSession, base: str) -> DataFrame:
    """Adjusted odds ratios of default from a maximum-likelihood logistic model, Wald 95% intervals."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    loans = clean_loan_book(spark, base)
    home = F.when(F.col("home_ownership").isin("ANY", "NONE"), "OTHER").otherwise(F.col("home_ownership"))
    terms = loans.select(
        F.col("defaulted").cast("double").alias("label"),
        (F.col("fico_score") / 100.0).alias("fico_per_100"), F.col("dti"),
        F.log(F.col("annual_inc") + 1).alias("log_annual_inc"),
        F.when(F.col("term_months") == 60, 1.0).otherwise(0.0).alias("term_60"), home.alias("home")).dropna()
    levels = sorted(r[0] for r in terms.select("home").distinct().collect() if r[0] != "MORTGAGE")
    names = ["fico_per_100", "dti", "log_annual_inc", "term_60"] + [f"home_{lv}" for lv in levels]
    terms = terms.withColumns({f"home_{lv}": F.when(F.col("home") == lv, 1.0).otherwise(0.0) for lv in levels})
    data = VectorAssembler(inputCols=names, outputCol="features").transform(terms)
    glm = GeneralizedLinearRegression(family="binomial", link="logit", maxIter=50, regParam=0.0).fit(data)
    summary = glm.summary
    coefs = list(glm.coefficients)
    ses = summary.coefficientStandardErrors[:len(names)]
    ps = summary.pValues[:len(names)]
    rows = [(n, float(c), float(s), float(p)) for n, c, s, p in zip(names, coefs, ses, ps)]
    table = spark.createDataFrame(rows, "term string, coef double, se double, p_value double")
    z = S.Z975
    return table.select("term", "coef", F.exp("coef").alias("odds_ratio"),
                        F.exp(F.col("coef") - z * F.col("se")).alias("ci_low"),
                        F.exp(F.col("coef") + z * F.col("se")).alias("ci_high"), "p_value")


def unemployment_change_point(spark: SparkSession, base: str) -> DataFrame:
    """Pettitt change point of each monthly indicator series."""
    from yardstick.operators.timeseries import pettitt
    monthly = ["UNRATE", "CPIAUCSL", "FEDFUNDS", "UMCSENT"]
    latest = FE.latest_vintage(read_table(spark, base, "macro_series"), monthly)
    return pettitt(latest, ["series_id"], "obs_month", "value").withColumnRenamed("change_time", "change_date")


UNEMPLOYMENT_CHANGE_POINT_SQL = """
WITH v AS (SELECT series_id, CAST(date_trunc('month', obs_date) AS DATE) AS d, arg_max(value, realtime_start) AS value
           FROM macro_series WHERE value IS NOT NULL AND series_id IN ('UNRATE', 'CPIAUCSL', 'FEDFUNDS', 'UMCSENT') GROUP BY 1, 2),
r AS (SELECT series_id, d, rank() OVER (PARTITION BY series_id ORDER BY value)
             + (COUNT(*) OVER (PARTITION BY series_id, value) - 1) / 2.0 AS rk, COUNT(*) OVER (PARTITION BY series_id) AS n FROM v),
u AS (SELECT series_id, d, n, row_number() OVER (PARTITION BY series_id ORDER BY d) AS t,
             SUM(rk) OVER (PARTITION BY series_id ORDER BY d ROWS UNBOUNDED PRECEDING) AS s FROM r),
k AS (SELECT series_id, d, n, t, abs(2 * s - t * (n + 1)) AS k FROM u),
b AS (SELECT series_id, n, arg_min(d, (-k, t)) AS change_date, MAX(k) AS k FROM k GROUP BY 1, 2)
SELECT series_id, n, change_date, CAST(k AS DOUBLE) AS k,
       least(1.0, 2 * exp(-6 * k * k / (power(n, 3) + power(n, 2)))) AS p_value FROM b
"""


RATE_PREDICTORS = ["fico_score", "dti", "annual_inc", "loan_amnt", "term_months", "emp_years"]


def interest_rate_model(spark: SparkSession, base: str) -> DataFrame:
    """Ordinary least squares of the interest rate on score, debt ratio, income,
    amount, term and tenure over resolved loans (complete cases): coefficients
    with errors, intervals and variance inflation, and the fit's R², AIC, BIC."""
    loans = clean_loan_book(spark, base)
    return ST.linear_model(loans, [], "int_rate", RATE_PREDICTORS)


MODEL_COLUMNS = ["loan_amnt", "term_months", "int_rate", "installment", "grade_enc", "sub_grade_enc", "emp_years",
                 "annual_inc", "dti", "fico_score", "revol_util"]


def default_feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """Which loan columns drive default models: random-forest impurity importance
    and the absolute standardised logistic coefficient per column, each ranked."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
    from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler

    cols = MODEL_COLUMNS
    loans = clean_loan_book(spark, base).select(F.col("defaulted").cast("double"),
                                                *[F.col(c).cast("double") for c in cols])
    prep = [Imputer(inputCols=cols, outputCols=[f"_i_{c}" for c in cols], strategy="median"),
            VectorAssembler(inputCols=[f"_i_{c}" for c in cols], outputCol="features"),
            StandardScaler(inputCol="features", outputCol="_z", withMean=True, withStd=True)]
    forest = Pipeline(stages=[*prep, RandomForestClassifier(featuresCol="features", labelCol="defaulted",
                                                            numTrees=30, maxDepth=6, seed=3)]).fit(loans)
    logistic = Pipeline(stages=[*prep, LogisticRegression(featuresCol="_z", labelCol="defaulted",
                                                          maxIter=100, regParam=0.001)]).fit(loans)
    imp = forest.stages[-1].featureImportances.toArray()
    coef = logistic.stages[-1].coefficients.toArray()
    rows = [("random_forest", c, float(v)) for c, v in zip(cols, imp)] + \
           [("logistic", c, float(abs(v))) for c, v in zip(cols, coef)]
    table = spark.createDataFrame(rows, "model string, feature string, importance double")
    from pyspark.sql import Window
    # One row per (model, column): the ranking window holds a handful of rows.
    rank = Window.partitionBy("model").orderBy(F.col("importance").desc(), "feature")
    return table.withColumn("rank", F.row_number().over(rank))


ROBUSTNESS_SHIFTS = ["gaussian", "scale_shift", "lognormal", "mask", "mask_above_median", "remove_features",
                     "drop_minority", "redraw_and_flip"]
ROBUSTNESS_INTENSITIES = [0.0, 0.1, 0.2, 0.3, 0.4, 0.5]


def _robustness_setup(spark: SparkSession, base: str):
    """Logistic and forest default models fitted on the earliest 85% of resolved
    loans, the later 15% as evaluation rows, and the training deviations."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
    from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler

    cols = MODEL_COLUMNS
    loans = clean_loan_book(spark, base).select("id", "issue_month", F.col("defaulted").cast("double"),
                                                *[F.col(c).cast("double") for c in cols])
    split = M.chronological_split(loans, ["issue_month", "id"], 0.85).cache()
    train, test = split.where("is_train"), split.where("NOT is_train")
    prep = [Imputer(inputCols=cols, outputCols=[f"_i_{c}" for c in cols], strategy="median"),
            VectorAssembler(inputCols=[f"_i_{c}" for c in cols], outputCol="features"),
            StandardScaler(inputCol="features", outputCol="_z", withMean=True, withStd=True)]
    models = {
        "logistic": Pipeline(stages=[*prep, LogisticRegression(featuresCol="_z", labelCol="defaulted",
                                                               maxIter=100, regParam=0.001)]).fit(train),
        "random_forest": Pipeline(stages=[*prep, RandomForestClassifier(
            featuresCol="features", labelCol="defaulted", numTrees=30, maxDepth=6, seed=3)]).fit(train),
    }
    sd = train.agg(*[F.stddev_samp(c).alias(c) for c in cols]).first().asDict()
    return models, test, sd


def default_model_robustness(spark: SparkSession, base: str) -> DataFrame:
    """How default models trained on the earliest 85% of resolved loans hold up
    on the later 15% when its inputs are shifted: AUC and accuracy of a
    logistic model and a random forest per shift and intensity, the AUC
    retained against the unshifted hold-out, and its area over intensity.
    Removed and redrawn are the five inputs that matter most to the forest."""
    from yardstick.operators import robustness as RB

    models, test, sd = _robustness_setup(spark, base)
    weights = models["random_forest"].stages[-1].featureImportances.toArray()
    ranked = [c for _, c in sorted(zip(-weights, MODEL_COLUMNS, strict=True))][:5]
    stacked = RB.scenarios(test, "id", "defaulted", MODEL_COLUMNS, ROBUSTNESS_SHIFTS, ROBUSTNESS_INTENSITIES, sd,
                           minority=1, ranked=ranked)
    return RB.rank_robustness(RB.robustness_sweep(models, stacked, "defaulted"), "auc")


def default_model_confidence_shift(spark: SparkSession, base: str) -> DataFrame:
    """How sure the default models are before and after each input shift: the
    share of hold-out loans per 0.05-wide bin of top-class probability and
    the mean, per model, shift and intensity."""
    from yardstick.operators import robustness as RB

    models, test, sd = _robustness_setup(spark, base)
    stacked = RB.scenarios(test, "id", "defaulted", MODEL_COLUMNS, ["gaussian", "mask"], [0.0, 0.25, 0.5], sd)
    return RB.confidence_shift(models, stacked, "defaulted", ["shift", "intensity"])


# Stress scenarios on the hold-out loans: (name, column overrides).  Debt ratio
# up a quarter, score down 40 points, income down a fifth, rate up two points.
# Each override is (column, factor, shift): the column becomes column * factor + shift.
STRESS_SCENARIOS = [
    ("base", []),
    ("dti_up_25pct", [("dti", 1.25, 0.0)]),
    ("fico_down_40", [("fico_score", 1.0, -40.0)]),
    ("income_down_20pct", [("annual_inc", 0.8, 0.0)]),
    ("rate_up_2pts", [("int_rate", 1.0, 2.0)]),
]


def default_model_stress_test(spark: SparkSession, base: str) -> DataFrame:
    """AUC, Brier score and approval rate of the default models on the hold-out
    loans under adverse overrides of their inputs, with the change from base."""
    from functools import reduce as fold

    from yardstick.operators import robustness as RB

    models, test, _ = _robustness_setup(spark, base)
    stacked = fold(lambda a, b: a.unionByName(b), [
        test.withColumns({c: F.col(c) * factor + shift for c, factor, shift in over}).withColumn("scenario", F.lit(name))
        for name, over in STRESS_SCENARIOS])
    return RB.stress_test(models, stacked, "defaulted")


SKEW_METHODS = ["log1p", "log10", "sqrt", "reflected_log"]


def loan_income_skew(spark: SparkSession, base: str) -> DataFrame:
    """Skewness of annual income over resolved loans before and after each skew
    reduction (log1p, log10(x + 1), square root, reflected log)."""
    from functools import reduce as fold

    from yardstick.operators.sampling import reduce_skew

    loans = clean_loan_book(spark, base).select("annual_inc").where(F.col("annual_inc").isNotNull())
    parts = []
    for m in SKEW_METHODS:
        t = reduce_skew(loans, "annual_inc", m, "after")
        parts.append(t.agg(F.skewness("annual_inc").alias("skew_before"), F.skewness("after").alias("skew_after"))
                     .withColumn("method", F.lit(m)))
    return fold(lambda a, b: a.unionByName(b), parts).select("method", "skew_before", "skew_after")


def loan_class_balance(spark: SparkSession, base: str) -> DataFrame:
    """Per default class: loans, the balancing weight n / (classes · n_class), and
    the rows after upsampling every class to the majority count."""
    from yardstick.operators.sampling import class_weights, upsample_to_majority

    loans = clean_loan_book(spark, base).select("id", "defaulted")
    weights = class_weights(loans, "defaulted").groupBy("defaulted").agg(
        F.count("*").alias("loans"), F.first("class_weight").alias("class_weight"))
    upsampled = upsample_to_majority(loans, "defaulted", "id").groupBy("defaulted").agg(
        F.count("*").alias("rows_after_upsampling"))
    return weights.join(upsampled, "defaulted")


def job_title_sample(spark: SparkSession, base: str) -> DataFrame:
    """Up to 100 loans from each of the ten most common normalised job titles,
    chosen by a seeded hash of the loan id, for manual review."""
    from yardstick.operators.sampling import stratified_sample

    loans = loans_raw(spark, base).dropDuplicates(["id"]).where(F.col("emp_title").isNotNull()).select(
        "id", "emp_title", "loan_amnt", "grade", "loan_status", _title("emp_title").alias("title"))
    return stratified_sample(loans, "id", "title", top=10, n=100)


def income_median_split(spark: SparkSession, base: str) -> DataFrame:
    """Loans with annual income at or above their grade's median (High) or below
    (Low), counted per grade and issue year."""
    letters = F.array(*[F.lit(g) for g in "ABCDEFG"])
    loans = clean_loan_book(spark, base).select(
        F.element_at(letters, F.col("grade_enc") + 1).alias("grade"), F.year("issue_month").alias("issue_year"),
        "annual_inc")
    return ST.median_split(loans, ["grade"], "annual_inc", "issue_year")


RATE_CANDIDATES = ["fico_score", "dti", "annual_inc", "loan_amnt", "term_months", "emp_years", "revol_util",
                   "installment"]


def interest_rate_stepwise(spark: SparkSession, base: str) -> DataFrame:
    """Forward-backward AIC selection of interest-rate predictors over resolved
    loans: each step's added or dropped term, AIC and the terms kept."""
    return ST.stepwise_select(clean_loan_book(spark, base), "int_rate", RATE_CANDIDATES)


def interest_rate_diagnostics(spark: SparkSession, base: str) -> DataFrame:
    """Diagnostics of the interest-rate regression: Breusch-Pagan test of constant
    error variance, largest leverage and the count of influential loans."""
    _, summary = ST.regression_diagnostics(clean_loan_book(spark, base), "id", "int_rate", RATE_PREDICTORS)
    return summary


def influential_loans(spark: SparkSession, base: str) -> DataFrame:
    """Loans whose Cook's distance in the interest-rate regression exceeds 4/n,
    with leverage and studentised residual."""
    rows, _ = ST.regression_diagnostics(clean_loan_book(spark, base), "id", "int_rate", RATE_PREDICTORS)
    n = rows.agg(F.count("*").alias("_n")).withColumn("_k", F.lit(1))
    return rows.withColumn("_k", F.lit(1)).join(n, "_k").where(
        F.col("cooks_distance") > 4.0 / F.col("_n")).drop("_k", "_n")


INCOME_MEDIAN_SPLIT_SQL = f"""
WITH l AS (SELECT substr('ABCDEFG', grade_enc + 1, 1) AS grade, CAST(year(issue_month) AS INTEGER) AS issue_year,
                  annual_inc FROM ({_LOANS_SQL})),
m AS (SELECT grade, quantile_cont(annual_inc, 0.5) AS median FROM l WHERE annual_inc IS NOT NULL GROUP BY 1)
SELECT l.grade, l.issue_year, CASE WHEN l.annual_inc >= m.median THEN 'High' ELSE 'Low' END AS level,
       COUNT(*) AS "rows", ANY_VALUE(m.median) AS median
FROM l LEFT JOIN m USING (grade) WHERE l.annual_inc IS NOT NULL AND m.median IS NOT NULL GROUP BY 1, 2, 3
"""


def default_classifier_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Default classifiers side by side on the same chronological split of resolved
    loans (earliest 85% to train): majority-class baseline, Gaussian naive
    Bayes, logistic regression, linear SVM, decision tree, random forest and
    gradient boosting, with hold-out AUC, accuracy, precision, recall and F1
    of the default class."""
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.ml import Pipeline
    from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
                                           NaiveBayes, RandomForestClassifier)
    from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array
    from functools import reduce as fold

    from yardstick.operators.evaluation import confusion_metrics
    from yardstick.operators.ranks import binary_auc

    cols = MODEL_COLUMNS
    loans = clean_loan_book(spark, base).select("id", "issue_month", F.col("defaulted").cast("double"),
                                                *[F.col(c).cast("double") for c in cols])
    split = M.chronological_split(loans, ["issue_month", "id"], 0.85).cache()
    train, test = split.where("is_train"), split.where("NOT is_train")
    prep = [Imputer(inputCols=cols, outputCols=[f"_i_{c}" for c in cols], strategy="median"),
            VectorAssembler(inputCols=[f"_i_{c}" for c in cols], outputCol="features"),
            StandardScaler(inputCol="features", outputCol="_z", withMean=True, withStd=True)]
    learners = {
        "naive_bayes": NaiveBayes(featuresCol="_z", labelCol="defaulted", modelType="gaussian"),
        "logistic": LogisticRegression(featuresCol="_z", labelCol="defaulted", maxIter=100, regParam=0.001),
        "linear_svm": LinearSVC(featuresCol="_z", labelCol="defaulted", maxIter=100, regParam=0.01),
        "decision_tree": DecisionTreeClassifier(featuresCol="features", labelCol="defaulted", maxDepth=5, seed=3),
        "random_forest": RandomForestClassifier(featuresCol="features", labelCol="defaulted", numTrees=30,
                                                maxDepth=6, seed=3),
        "boosting": GBTClassifier(featuresCol="features", labelCol="defaulted", maxIter=20, maxDepth=3, seed=3),
    }
    # Fits are independent Spark jobs; a few driver threads let them run side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        fitted = dict(zip(learners, pool.map(lambda est: Pipeline(stages=[*prep, est]).fit(train),
                                             learners.values())))
    majority = train.agg(F.avg("defaulted").alias("_r")).withColumn(
        "_pred", (F.col("_r") >= 0.5).cast("double")).withColumn("_k", F.lit(1))
    scored = [test.withColumn("_k", F.lit(1)).join(majority, "_k").select(
        F.lit("majority_baseline").alias("model"), F.col("defaulted").cast("int").alias("y"),
        F.lit(0.5).alias("score"), F.col("_pred").alias("pred"))]
    for name, model in fitted.items():
        # The SVM has no probability; its margin ranks the loans for the AUC.
        raw = vector_to_array("rawPrediction")[1] if name == "linear_svm" else vector_to_array("probability")[1]
        scored.append(model.transform(test).select(F.lit(name).alias("model"), F.col("defaulted").cast("int").alias("y"),
                                                   raw.alias("score"), F.col("prediction").alias("pred")))
    allrows = fold(lambda a, b: a.unionByName(b), scored)
    metrics = confusion_metrics(allrows, ["model"], "y", F.col("pred") == 1.0)
    auc = binary_auc(allrows, ["model"], "y", "score")
    return metrics.join(auc, "model").select("model", "auc", "accuracy", "precision", "recall", "f1",
                                             "tp", "fp", "tn", "fn")


def _time_split_loans(spark: SparkSession, base: str, fractions=(0.70, 0.85)) -> DataFrame:
    """Resolved loans with ``part`` = train, valid or test by issue month (then id):
    the first 70%, the next 15% and the last 15%."""
    cols = MODEL_COLUMNS
    loans = clean_loan_book(spark, base).select("id", "issue_month", F.col("defaulted").cast("double"),
                                                *[F.col(c).cast("double") for c in cols])
    pos = M.global_position(loans, ["issue_month", "id"])
    n = F.col("group_rows")
    part = (F.when(F.col("position") < F.floor(n * fractions[0]), "train")
            .when(F.col("position") < F.floor(n * fractions[1]), "valid").otherwise("test"))
    return pos.withColumn("part", part).drop("position", "group_rows")


FOREST_DEPTHS = [2, 4, 6, 8, 10]


def forest_depth_tuning(spark: SparkSession, base: str) -> DataFrame:
    """Hold-out tuning of the random-forest depth on a three-way time split of
    resolved loans: training and validation AUC per depth; the depth with the
    best validation AUC (the shallower on ties) is also scored on the test part."""
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import Imputer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    from yardstick.operators.ranks import binary_auc

    cols = MODEL_COLUMNS
    data = _time_split_loans(spark, base).cache()
    train = data.where(F.col("part") == "train")
    prep = [Imputer(inputCols=cols, outputCols=[f"_i_{c}" for c in cols], strategy="median"),
            VectorAssembler(inputCols=[f"_i_{c}" for c in cols], outputCol="features")]

    def fit(depth):
        forest = RandomForestClassifier(featuresCol="features", labelCol="defaulted", numTrees=30, maxDepth=depth,
                                        seed=3)
        return Pipeline(stages=[*prep, forest]).fit(train)

    with ThreadPoolExecutor(max_workers=4) as pool:
        models = dict(zip(FOREST_DEPTHS, pool.map(fit, FOREST_DEPTHS)))
    from functools import reduce as fold
    scored = fold(lambda a, b: a.unionByName(b), [
        m.transform(data).select(F.lit(d).alias("max_depth"), "part", F.col("defaulted").cast("int").alias("y"),
                                 vector_to_array("probability")[1].alias("p")) for d, m in models.items()])
    auc = binary_auc(scored, ["max_depth", "part"], "y", "p")
    wide = auc.groupBy("max_depth").pivot("part", ["train", "valid", "test"]).agg(F.first("auc"))
    best = wide.agg(F.min_by("max_depth", F.struct(-F.col("valid"), F.col("max_depth"))).alias("_best")).withColumn(
        "_k", F.lit(1))
    out = wide.withColumn("_k", F.lit(1)).join(best, "_k")
    return out.select("max_depth", F.col("train").alias("train_auc"), F.col("valid").alias("valid_auc"),
                      (F.col("max_depth") == F.col("_best")).alias("chosen"),
                      F.when(F.col("max_depth") == F.col("_best"), F.col("test")).alias("test_auc"))


def default_importance_drift(spark: SparkSession, base: str) -> DataFrame:
    """Whether what drives default changes over time: random-forest importances
    fitted on the earlier and the later half of resolved loans (by issue
    month), side by side per column with their ranks, and the Spearman
    correlation of the two importance lists repeated on each row (1 when
    fewer than two columns are compared)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import Imputer, VectorAssembler

    cols = MODEL_COLUMNS
    loans = clean_loan_book(spark, base).select("id", "issue_month", F.col("defaulted").cast("double"),
                                                *[F.col(c).cast("double") for c in cols])
    halves = M.chronological_split(loans, ["issue_month", "id"], 0.5).cache()
    prep = [Imputer(inputCols=cols, outputCols=[f"_i_{c}" for c in cols], strategy="median"),
            VectorAssembler(inputCols=[f"_i_{c}" for c in cols], outputCol="features")]
    rows = []
    for name, part in (("earlier", halves.where("is_train")), ("later", halves.where("NOT is_train"))):
        model = Pipeline(stages=[*prep, RandomForestClassifier(featuresCol="features", labelCol="defaulted",
                                                               numTrees=30, maxDepth=6, seed=3)]).fit(part)
        rows += [(name, c, float(v)) for c, v in zip(cols, model.stages[-1].featureImportances.toArray())]
    table = spark.createDataFrame(rows, "half string, feature string, importance double")
    wide = table.groupBy("feature").pivot("half", ["earlier", "later"]).agg(F.first("importance"))
    from pyspark.sql import Window
    # One row per model column: these windows rank a handful of rows.
    wide = (wide.withColumn("earlier_rank", F.rank().over(Window.orderBy(F.col("earlier").desc())))
            .withColumn("later_rank", F.rank().over(Window.orderBy(F.col("later").desc()))))
    corr = ST.rank_correlation(wide.withColumn("_g", F.lit(1)), ["_g"], "earlier", "later")
    return wide.withColumn("_g", F.lit(1)).join(corr, "_g", "left").select(
        "feature", F.col("earlier").alias("earlier_importance"), F.col("later").alias("later_importance"),
        "earlier_rank", "later_rank",
        F.when(F.count("*").over(Window.partitionBy()) < 2, F.lit(1.0)).otherwise(F.col("spearman")).alias(
            "spearman"))


def rate_tukey_by_grade(spark: SparkSession, base: str) -> DataFrame:
    """Which grades differ in interest rate: Tukey HSD for every pair of grades
    over resolved loans, with family-wise p-values and 95% intervals."""
    letters = F.array(*[F.lit(g) for g in "ABCDEFG"])
    loans = clean_loan_book(spark, base).select(F.element_at(letters, F.col("grade_enc") + 1).alias("grade"),
                                                "int_rate")
    return ST.tukey_hsd(loans, "grade", "int_rate")


# Job-title rules, first match wins: (kind, pattern, sector).  Patterns are matched
# against the trimmed, lower-cased title.
SECTOR_RULES = [
    ("exact", "rn", "Healthcare"),
    ("keyword", "nurse", "Healthcare"),
    ("keyword", "doctor", "Healthcare"),
    ("keyword", "teacher", "Education"),
    ("keyword", "professor", "Education"),
    ("keyword", "driver", "Transport"),
    ("keyword", "engineer", "Engineering"),
    ("keyword", "ingénieur", "Engineering"),
    ("keyword", "técnico", "Engineering"),
    ("keyword", "electrician", "Trades"),
    ("keyword", "chef", "Hospitality"),
    ("keyword", "cashier", "Retail and sales"),
    ("keyword", "sales", "Retail and sales"),
    ("keyword", "police", "Public safety"),
    ("keyword", "accountant", "Finance"),
    ("keyword", "president", "Management"),
    ("keyword", "manager", "Management"),
    ("exact", "owner", "Management"),
    ("keyword", "lagerist", "Logistics"),
]


def job_sector_default_rates(spark: SparkSession, base: str) -> DataFrame:
    """Default rate of resolved loans per job sector, the sector taken from the
    employment title by ordered keyword rules (no title: Unknown; no rule:
    Other), with Wilson 95% intervals."""
    typed = FE.typed_loans(loans_raw(spark, base)).where("resolved")
    titled = FE.map_categories(typed, "emp_title", SECTOR_RULES, "sector").withColumn(
        "sector", F.when(F.col("emp_title").isNull() | (F.trim("emp_title") == ""), F.lit("Unknown"))
        .otherwise(F.col("sector")))
    per = titled.groupBy("sector").agg(F.count("*").alias("loans"), F.sum("defaulted").alias("defaults"))
    low, high = S.wilson_interval(F.col("defaults"), F.col("loans"))
    return per.select("sector", "loans", F.col("defaults").cast("bigint").alias("defaults"),
                      (F.col("defaults") / F.col("loans")).alias("default_rate"), low.alias("ci_low"),
                      high.alias("ci_high"))


def amount_income_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Two-way histogram of loan amount against annual income over resolved loans:
    counts in a 10 x 10 grid of equal-width bins with their edges."""
    loans = clean_loan_book(spark, base)
    return ST.histogram(loans, [], "loan_amnt", 10, "annual_inc", 10)


def oversampled_loans(spark: SparkSession, base: str) -> DataFrame:
    """Real loans without gaps in their numbers, and synthetic ones of the rarer class until both are equally many.

    ``base_id`` and ``neighbour_id`` name the two similar loans between which a synthetic one lies."""
    numbers = ["loan_amnt", "int_rate", "annual_inc", "dti", "fico_score"]
    loans = clean_loan_book(spark, base).dropna(subset=numbers).select(
        "id", *[F.col(c).cast("double").alias(c) for c in numbers], "home_ownership", "purpose", "defaulted")
    return oversample_between_neighbours(loans, "id", "defaulted", numbers, ["home_ownership", "purpose"]).select(
        F.col("id").alias("base_id"), "neighbour_id", *numbers, "home_ownership", "purpose", "defaulted")
