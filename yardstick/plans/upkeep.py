"""Upkeep of the default model, replayed on past loans: watch for drift, retrain, promote what is better."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardstick.operators.drift import drift_report
from yardstick.operators.modelling import global_position
from yardstick.operators.ranks import binary_auc
from yardstick.plans.lending import clean_loan_book
from yardstick.session import run_folder, stored

MODEL_INPUTS = ["loan_amnt", "term_months", "int_rate", "installment", "grade_enc", "sub_grade_enc", "emp_years", "annual_inc", "dti",
                "fico_score", "revol_util"]
WATCHED_INPUTS = ["loan_amnt", "int_rate", "annual_inc", "dti", "fico_score"]
AUC_LOSS = 0.03  # a model that ranks this much worse than when it was new has decayed
AUC_GAIN = 0.005  # a new model must be this much better than the one in use
REPLAY_COLUMNS = ("quarter_start date, loans bigint, input_drift boolean, live_auc double, concept_drift boolean, retrained boolean, "
                  "new_auc double, promoted boolean")


def loans_in_order(loans: DataFrame) -> DataFrame:
    """Model inputs and outcome of each loan with its ``position`` by issue month and id.

    Later loans don't change the positions of earlier ones, so "all loans so far" and "the earlier 85% of them" are
    ranges of positions, which the scan of the stored table can skip files by."""
    rows = loans.select("id", "issue_month", "defaulted", *[F.col(c).cast("double").alias(c) for c in MODEL_INPUTS])
    return global_position(rows, ["issue_month", "id"]).drop("group_rows").withColumn(
        "quarter_start", F.trunc("issue_month", "quarter"))


def fit_default_model(train: DataFrame) -> PipelineModel | None:
    """Logistic default model; None if the loans don't show both outcomes. Gaps take the mean; inputs without any value are left out."""
    seen = train.agg(F.count_distinct("defaulted").alias("outcomes"), *[F.count(c).alias(c) for c in MODEL_INPUTS]).first()
    if seen["outcomes"] < 2:
        return None
    known = [c for c in MODEL_INPUTS if seen[c]]
    filled = [f"{c}_filled" for c in known]
    return Pipeline(stages=[
        Imputer(inputCols=known, outputCols=filled, strategy="mean"), VectorAssembler(inputCols=filled, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="defaulted", regParam=0.01, maxIter=20)]).fit(train)


def model_auc(model: PipelineModel, loans: DataFrame) -> float | None:
    """Exact ROC AUC of the model on these loans, ties counted half; None unless they show both outcomes."""
    if loans.select("defaulted").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(labelCol="defaulted", numBins=0).evaluate(model.transform(loans))


def save_model(spark: SparkSession, model: PipelineModel, new_auc: float, learned_from: int, path: str) -> None:
    """Save a promoted model with its AUC when new and the number of loans that it learned from."""
    model.save(f"{path}/model")
    spark.createDataFrame([(new_auc, learned_from)], "new_auc double, learned_from bigint").coalesce(1).write.parquet(f"{path}/facts")


def watch_quarters(path: str, loans: DataFrame, first: int, end: int) -> dict:
    """How the model saved at ``path`` fares in each quarter of the loans at positions ``first`` to ``end``:
    its AUC when new, its AUC on the quarter's loans, and whether an input drifted from what it learned from."""
    spark = loans.sparkSession
    to_beat, learned_from = spark.read.parquet(f"{path}/facts").first()
    now = loans.where((F.col("position") >= first) & (F.col("position") < end))
    scored = PipelineModel.load(f"{path}/model").transform(now).withColumn("score", vector_to_array("probability")[1])
    live = {r.quarter_start: r.auc for r in binary_auc(scored, ["quarter_start"], "defaulted", "score").collect()}

    def long(rows, quarter):
        return rows.select(quarter.alias("quarter_start"), F.inline(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in WATCHED_INPUTS])))

    learned = loans.where(F.col("position") < learned_from).withColumn("quarter", F.explode(F.array(*[F.lit(q) for q in live])))
    report = drift_report(long(learned, F.col("quarter")), long(now, F.col("quarter_start")), ["quarter_start", "feature"])
    drifted = {r.quarter_start for r in report.where("drifted").select("quarter_start").distinct().collect()}
    return {q: (to_beat, auc, q in drifted) for q, auc in live.items()}


def replay_upkeep(loans: DataFrame, models: str, ahead: int = 8) -> DataFrame:
    """One row per quarter of ``loans_in_order``; promoted models are saved under ``models`` and serve from the next quarter.

    What happens in a quarter depends only on its loans, earlier ones and the model in use. So ``ahead`` quarters are
    looked at together as if none of them promoted a model; from the first that does, the later ones are looked at
    again with the new model. Models learned on the way are kept for that. Without loans there are no rows."""
    spark = loans.sparkSession
    position = F.col("position")
    quarters, so_far = [], 0
    for start, count in loans.groupBy("quarter_start").count().orderBy("quarter_start").collect():
        quarters.append((start, so_far, so_far + count))
        so_far += count
    learned = {}

    def learn(end: int) -> None:
        """A model that learns from the earlier 85% of the first ``end`` loans, and its AUC on the rest."""
        cut = end * 85 // 100
        model = fit_default_model(loans.where(position < cut))
        learned[end] = model, model and model_auc(model, loans.where((position >= cut) & (position < end))), cut

    rows, in_use = [], None
    with ThreadPoolExecutor(ahead) as pool:
        while len(rows) < len(quarters):
            coming = quarters[len(rows):len(rows) + ahead]
            watched = watch_quarters(in_use, loans, coming[0][1], coming[-1][2]) if in_use else {}
            seen = []
            for start, first, end in coming:
                to_beat, live_auc, drifted = watched.get(start, (None, None, False))
                decayed = live_auc is not None and to_beat - live_auc > AUC_LOSS
                seen.append((start, end - first, drifted, live_auc, decayed, drifted or decayed or not in_use, to_beat, end))
            list(pool.map(learn, [end for *_, retrain, _, end in seen if retrain and end not in learned]))
            for *facts, retrain, to_beat, end in seen:
                model, new_auc, cut = learned[end] if retrain else (None, None, None)
                promoted = new_auc is not None and (to_beat is None or new_auc - to_beat >= AUC_GAIN)
                rows.append((*facts, retrain, new_auc, promoted))
                if promoted:
                    in_use = f"{models}/{facts[0]}"
                    save_model(spark, model, new_auc, cut, in_use)
                    break
    return spark.createDataFrame(rows, REPLAY_COLUMNS)


def replay_model_retraining(spark: SparkSession, base: str) -> DataFrame:
    """How a lender's default model would have been watched, retrained and replaced, quarter by quarter."""
    loans = stored(loans_in_order(clean_loan_book(spark, base)), "loans-in-order")
    return replay_upkeep(loans, run_folder(spark, "default-models"))
