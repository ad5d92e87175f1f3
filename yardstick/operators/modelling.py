"""Model training on Spark MLlib: splits, folds, a stacked ensemble, logistic
odds ratios, cross-validated grid search and user segmentation.

Only model-sized results (coefficients, cluster centres, metric lists)
reach the driver; all fitting runs as MLlib jobs over the partitioned data.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardstick.operators.ranks import weight_below


def global_position(df: DataFrame, order: list[str], keys: list[str] | None = None) -> DataFrame:
    """0-based position of each row in (keys, order) order, computed without a
    single-task window.  ``order`` must make rows unique within keys."""
    keys = keys or []
    ranked = weight_below(df.withColumn("_ord", F.struct(*order)).withColumn("_one", F.lit(1)),
                          keys, "_ord", ["_one"])
    return ranked.withColumnRenamed("_one_below", "position").withColumnRenamed("_one_total", "group_rows") \
        .drop("_ord", "_one")


def chronological_split(df: DataFrame, order: list[str], train_fraction: float = 0.85) -> DataFrame:
    """Adds ``is_train``: the first floor(fraction · n) rows in ``order`` train."""
    pos = global_position(df, order)
    return pos.withColumn("is_train", F.col("position") < F.floor(F.col("group_rows") * train_fraction)) \
        .drop("position", "group_rows")


def stratified_folds(df: DataFrame, label: str, key: str, folds: int = 5, seed: int = 17) -> DataFrame:
    """Fold 0..folds-1 per row; within each label value fold sizes differ by at most one.

    Rows are ordered within their class by a hash of (seed, key), so the same
    input always gives the same folds, and dealt round-robin.
    """
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    pos = global_position(hashed, ["_h", key], [label])
    return pos.withColumn("fold", F.pmod(F.col("position"), F.lit(folds)).cast("int")).drop("_h", "position", "group_rows")


def packed_for_fitting(df: DataFrame, key: str) -> DataFrame:
    """``df`` in as few partitions as keep tasks small, kept in memory.

    A fit passes over its rows up to hundreds of times, and each pass starts one task per partition, which on small
    partitions costs more than the work itself. Rows are placed and sorted by ``key``, so that forests, which
    draw their samples by place, come out the same in every run."""
    df = df.persist()
    rows = df.count()
    parts = max(1, min(4, rows // 25_000), math.ceil(rows / 250_000))
    packed = df.repartition(parts, key).sortWithinPartitions(key).persist()
    packed.count()
    df.unpersist()
    return packed


def fit_side_by_side(data: DataFrame, fit: Callable, jobs: list) -> list:
    """``fit`` of every job, in order. Fits are independent Spark jobs, so a few driver threads submit them together:
    as many as give every core work, since each one holds its own copy of the rows in memory."""
    cores, parts = data.sparkSession.sparkContext.defaultParallelism, data.rdd.getNumPartitions()
    with ThreadPoolExecutor(max_workers=min(16, max(2, 3 * cores // parts))) as pool:
        return list(pool.map(fit, jobs))


def cross_validate(folded: DataFrame, prepare: Pipeline, candidates: list, evaluator, key: str, folds: int = 5) -> list[list[float]]:
    """The metric of every candidate estimator on each fold, learned from the other folds.

    ``prepare`` is fitted once per fold, on the rows that the candidates learn from, and serves all of them."""
    data = packed_for_fitting(folded, key)
    made = [stage.getOutputCol() for stage in prepare.getStages() if stage.hasParam("outputCol") and stage.isSet("outputCol")]

    def measure(f):
        prepared = prepare.fit(data.where(F.col("fold") != f)).transform(data)
        prepared = prepared.select("fold", evaluator.getLabelCol(), *made).persist()
        learned, held = prepared.where(F.col("fold") != f), prepared.where(F.col("fold") == f)
        found = [evaluator.evaluate(candidate.fit(learned).transform(held)) for candidate in candidates]
        prepared.unpersist()
        return found

    by_fold = fit_side_by_side(data, measure, list(range(folds)))
    data.unpersist()
    return [list(metrics) for metrics in zip(*by_fold, strict=True)]


def _base_learners(features: str, label: str):
    return {
        "logistic": Pipeline(stages=[
            StandardScaler(inputCol=features, outputCol="_scaled", withMean=True, withStd=True),
            LogisticRegression(featuresCol="_scaled", labelCol=label, maxIter=100, regParam=0.001)]),
        "forest": RandomForestClassifier(featuresCol=features, labelCol=label, numTrees=30, maxDepth=6, seed=3),
        "boosting": GBTClassifier(featuresCol=features, labelCol=label, maxIter=15, maxDepth=3, seed=3),
    }


def _prob(pred: DataFrame, name: str) -> DataFrame:
    return pred.withColumn(name, vector_to_array("probability")[1])


class StackedEnsemble:
    """Stacked default model: base learners' out-of-fold probabilities train a
    logistic meta-model; new rows are scored by averaging each base's fold
    models and applying the meta-model.  ``save``/``load`` persist every stage."""

    def __init__(self, prep: PipelineModel, bases: dict[str, list], meta: PipelineModel, columns: list[str]):
        self.prep, self.bases, self.meta, self.columns = prep, bases, meta, columns

    @classmethod
    def fit(cls, train: DataFrame, columns: list[str], label: str, key: str, folds: int = 5) -> "StackedEnsemble":
        prep = Pipeline(stages=[
            Imputer(inputCols=columns, outputCols=[f"_i_{c}" for c in columns], strategy="median"),
            VectorAssembler(inputCols=[f"_i_{c}" for c in columns], outputCol="features")]).fit(train)
        data = stratified_folds(prep.transform(train).select(key, F.col(label).cast("double"), "features"), label, key, folds)
        data = packed_for_fitting(data, key)
        learners = _base_learners("features", label)
        jobs = [(name, f) for name in learners for f in range(folds)]
        fitted = fit_side_by_side(data, lambda job: learners[job[0]].fit(data.where(F.col("fold") != job[1])), jobs)
        bases = {name: fitted[i * folds:(i + 1) * folds] for i, name in enumerate(learners)}
        # The models of a fold score its held-out rows one after the other, so their columns need no join.
        held = []
        for f in range(folds):
            rows = data.where(F.col("fold") == f)
            for name, models in bases.items():
                rows = _prob(models[f].transform(rows), f"p_{name}").drop("_scaled", "rawPrediction", "probability", "prediction")
            held.append(rows.select(label, *[f"p_{name}" for name in bases]))
        stacked = reduce(DataFrame.unionByName, held).coalesce(data.rdd.getNumPartitions()).persist()
        meta = Pipeline(stages=[
            VectorAssembler(inputCols=[f"p_{n}" for n in bases], outputCol="meta_features"),
            LogisticRegression(featuresCol="meta_features", labelCol=label, maxIter=100)]).fit(stacked)
        stacked.unpersist()
        data.unpersist()
        return cls(prep, bases, meta, columns)

    def predict(self, rows: DataFrame, key: str) -> DataFrame:
        """``key`` and ``default_prob`` for every input row.

        All fold models are applied in one narrow chain of projections (each
        writes its own probability column), so scoring adds no shuffle.
        """
        cur = self.prep.transform(rows).select(key, "features")
        for name, models in self.bases.items():
            parts = []
            for i, m in enumerate(models):
                clf = m.stages[-1] if isinstance(m, PipelineModel) else m
                tag = f"{name}_{i}"
                clf.setProbabilityCol(f"_prob_{tag}").setRawPredictionCol(f"_raw_{tag}").setPredictionCol(f"_pred_{tag}")
                cur = m.transform(cur).drop("_scaled", f"_raw_{tag}", f"_pred_{tag}")
                parts.append(vector_to_array(f"_prob_{tag}")[1])
            cur = cur.withColumn(f"p_{name}", sum(parts[1:], parts[0]) / len(parts))
        out = self.meta.transform(cur.select(key, *[f"p_{n}" for n in self.bases]))
        return out.select(key, vector_to_array("probability")[1].alias("default_prob"))

    def save(self, path: str) -> None:
        self.prep.write().overwrite().save(os.path.join(path, "prep"))
        self.meta.write().overwrite().save(os.path.join(path, "meta"))
        for name, models in self.bases.items():
            for i, m in enumerate(models):
                m.write().overwrite().save(os.path.join(path, "bases", name, str(i)))
        spec = {"columns": self.columns, "bases": {n: len(ms) for n, ms in self.bases.items()}}
        _write_text(os.path.join(path, "spec.json"), json.dumps(spec))

    @classmethod
    def load(cls, path: str) -> "StackedEnsemble":
        from pyspark.ml.classification import GBTClassificationModel, RandomForestClassificationModel
        spec = json.loads(_read_text(os.path.join(path, "spec.json")))
        loaders = {"logistic": PipelineModel, "forest": RandomForestClassificationModel, "boosting": GBTClassificationModel}
        bases = {n: [loaders[n].load(os.path.join(path, "bases", n, str(i))) for i in range(k)]
                 for n, k in spec["bases"].items()}
        return cls(PipelineModel.load(os.path.join(path, "prep")), bases,
                   PipelineModel.load(os.path.join(path, "meta")), spec["columns"])


def _write_text(path: str, text: str) -> None:
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def _read_text(path: str) -> str:
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    return spark.read.text(path).first()[0]


def auc(df: DataFrame, label: str, score: str) -> float:
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                         metricName="areaUnderROC").evaluate(
        df.withColumn(label, F.col(label).cast("double")))
