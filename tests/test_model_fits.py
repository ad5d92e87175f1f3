"""Fits on packed tables, and cross-validation that prepares every fold once."""

import random

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from yardstick.operators import modelling as M


@pytest.fixture(scope="module")
def folded(spark):
    rng = random.Random(3)
    rows = [(i, i % 5, float(rng.random() < 0.3 + 0.4 * (x > 0)), None if i % 11 == 0 else x, rng.gauss(0, 1))
            for i, x in ((i, rng.gauss(0, 1)) for i in range(400))]
    return spark.createDataFrame(rows, "id long, fold int, y double, a double, b double").repartition(40)


def test_small_tables_are_fitted_in_one_task(folded):
    packed = M.packed_for_fitting(folded, "id")
    assert packed.rdd.getNumPartitions() == 1
    assert sorted(packed.collect()) == sorted(folded.collect())


def test_cross_validation_agrees_with_separate_pipelines(folded):
    prepare = Pipeline(stages=[Imputer(inputCols=["a", "b"], outputCols=["ia", "ib"], strategy="median"),
                               VectorAssembler(inputCols=["ia", "ib"], outputCol="features")])
    learner = LogisticRegression(labelCol="y")
    grid = ParamGridBuilder().addGrid(learner.regParam, [0.0, 0.5]).build()
    evaluator = BinaryClassificationEvaluator(labelCol="y")
    got = M.cross_validate(folded, prepare, [learner.copy(p) for p in grid], evaluator, "id")
    want = CrossValidator(estimator=Pipeline(stages=[*prepare.getStages(), learner]), estimatorParamMaps=grid,
                          evaluator=evaluator, foldCol="fold", numFolds=5).fit(folded).avgMetrics
    assert [len(m) for m in got] == [5, 5]
    assert [sum(m) / 5 for m in got] == pytest.approx(want, abs=1e-6)


def test_ensemble_learns_from_every_row_once(folded, monkeypatch):
    """Also where keys repeat, the scores of held-out rows are not multiplied by joining them."""
    monkeypatch.setattr(M, "_base_learners", lambda features, label: {"logistic": LogisticRegression(featuresCol=features, labelCol=label)})
    rows = folded.selectExpr("id div 2 AS id", "y", "a", "b")
    model = M.StackedEnsemble.fit(rows, ["a", "b"], "y", "id")
    assert model.meta.stages[-1].summary.predictions.count() == 400
    assert M.auc(model.predict(folded, "id").join(folded, "id"), "y", "default_prob") > 0.6
