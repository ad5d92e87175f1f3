"""Loans as streams: decisions of a saved default model, and JSON messages for other services."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardstick.operators.features import clean_loans, typed_loans
from yardstick.session import run_folder
from yardstick.sources.batches import append_new, read_batches
from yardstick.sources.tables import read_table
from yardstick.streaming.score_stream import FILES_PER_BATCH, reader

INPUTS = ["loan_amnt", "term_months", "int_rate_num", "installment", "grade_enc", "sub_grade_enc", "emp_years", "annual_inc", "dti",
          "fico_score", "revol_util_num"]
FIRST_STREAMED = dt.date(2019, 1, 1)
DECISION_COLUMNS = ["id", "applicant_id", "default_prob", "decision", "issue_month"]


def _inputs(loans: DataFrame) -> DataFrame:
    return loans.withColumns({f"x_{c}": F.col(c).cast("double") for c in INPUTS})


def save_default_model(loans: DataFrame, path: str, before: dt.date = FIRST_STREAMED) -> None:
    """Fit a logistic default model on resolved loans issued before ``before`` and save it.

    Inputs that no training loan has are left out; other gaps take the training median."""
    train = _inputs(typed_loans(loans).where(F.col("resolved") & (F.col("issue_month") < F.lit(before))))
    known = train.agg(*[F.count(f"x_{c}").alias(c) for c in INPUTS]).first()
    names = [f"x_{c}" for c in INPUTS if known[c]]
    stages = [Imputer(inputCols=names, outputCols=[f"{n}_filled" for n in names], strategy="median"),
              VectorAssembler(inputCols=[f"{n}_filled" for n in names], outputCol="_raw"),
              StandardScaler(inputCol="_raw", outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="defaulted", regParam=0.01)]
    Pipeline(stages=stages).fit(train).write().overwrite().save(path)


def run_loan_scoring(spark: SparkSession, base: str, model_path: str, log_path: str, checkpoint: str, limit: float = 0.5,
                     files_per_batch: int = FILES_PER_BATCH):
    """Score streamed loans with the saved model and add each decision once to the log table."""
    model = PipelineModel.load(model_path)

    def score(batch: DataFrame, batch_id: int) -> None:
        loans = typed_loans(batch).where(F.col("issue_month") >= F.lit(FIRST_STREAMED))
        scored = model.transform(_inputs(loans)).withColumn("default_prob", vector_to_array("probability")[1])
        decided = scored.withColumn("decision", F.when(F.col("default_prob") >= limit, "deny").otherwise("approve"))
        append_new(decided.select(*DECISION_COLUMNS), log_path, batch_id, "id", "issue_month")

    return (reader(spark, base, "loan_applications", files_per_batch).writeStream.foreachBatch(score)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def score_loan_stream(spark: SparkSession, base: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Fit and save the model on older loans, stream the newer ones through it, and return the decision log."""
    root = run_folder(spark, "loan-decisions")
    save_default_model(read_table(spark, base, "loan_applications"), f"{root}/model")
    run_loan_scoring(spark, base, f"{root}/model", f"{root}/log", f"{root}/progress", files_per_batch=files_per_batch).awaitTermination()
    like = spark.createDataFrame([], "id bigint, applicant_id string, default_prob double, decision string, issue_month date")
    return read_batches(spark, f"{root}/log", like.schema).select(*DECISION_COLUMNS[:-1])


def run_publisher(spark: SparkSession, table: str, key: str, out_path: str, checkpoint: str):
    """Write each row of the Parquet table as one JSON message (``key``, ``value``), as a stream to files.

    The file sink's log makes every message count once, also after a restart."""
    rows = spark.readStream.schema(spark.read.parquet(table).schema).parquet(table)
    return (rows.select(key, F.to_json(F.struct("*")).alias("value")).writeStream.format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def publish_loan_records(spark: SparkSession, base: str) -> DataFrame:
    """Publish the cleaned loan book as JSON messages and return them."""
    root = run_folder(spark, "loan-messages")
    clean_loans(read_table(spark, base, "loan_applications")).write.parquet(f"{root}/book")
    run_publisher(spark, f"{root}/book", "id", f"{root}/messages", f"{root}/progress").awaitTermination()
    return spark.read.schema("id bigint, value string").parquet(f"{root}/messages")
