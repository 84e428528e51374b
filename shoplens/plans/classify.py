"""Binary classifiers: logistic regression with parameter overrides, and boosted trees.

Stored points are ``(point_id, split, label, features array<double>)``. A
point is usable when its label is present and its list holds exactly the
expected number of values, none of them NaN; it becomes a dense vector
through ``array_to_vector`` (a JVM function, no Python per row).

Logistic regression is fitted twice: with its own settings, then with
override maps merged in order (the last write of a parameter wins), which
leaves the estimator itself unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.catalog import load_table
from shoplens.plans import census
from shoplens.session import scratch_path

POINTS_TABLE = "dense_points"
DIMENSION = 3

# Logistic regression: the first fit, then the overrides applied in order.
FIRST_FIT = {"maxIter": 10, "regParam": 0.01}
OVERRIDE_STEPS = [
    {"maxIter": 20},
    {"maxIter": 30},
    {"regParam": 0.1, "threshold": 0.55},
    {"probabilityCol": "myProbability"},
]

# Boosted trees: 10 trees of depth at most 3, step size 0.3.
TREES = {"maxIter": 10, "maxDepth": 3, "stepSize": 0.3}
SEED = 42


def labeled_vectors(points: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """``point_id, split, label, features`` of usable points, features as a dense vector."""
    usable = points.where(
        F.col("label").isNotNull()
        & F.col("features").isNotNull()
        & (F.size("features") == F.lit(dimension))
        & F.forall("features", lambda x: x.isNotNull() & ~F.isnan(x))
    )
    return usable.select(
        "point_id", "split", F.col("label").cast("double"), array_to_vector("features").alias("features")
    )


def split_points(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``train`` and ``test`` points."""
    return vectors.where(F.col("split") == "train"), vectors.where(F.col("split") == "test")


def merge_overrides(estimator, *steps: Mapping[str, object]) -> dict[Param, object]:
    """Merge parameter maps in order into one ``{Param: value}``; the last write wins."""
    merged: dict[Param, object] = {}
    for step in steps:
        for name, value in step.items():
            merged[estimator.getParam(name)] = value
    return merged


def fit_logistic(training: DataFrame, settings: Mapping[str, object] = FIRST_FIT) -> LogisticRegressionModel:
    """Logistic regression with the given settings (10 iterations, regularization 0.01)."""
    return LogisticRegression(**settings).fit(training)


def fit_logistic_overridden(
    training: DataFrame,
    base: Mapping[str, object] = FIRST_FIT,
    steps: list[Mapping[str, object]] = OVERRIDE_STEPS,
) -> LogisticRegressionModel:
    """Refit with the override maps merged in order; the estimator keeps its own settings."""
    estimator = LogisticRegression(**base)
    return estimator.fit(training, merge_overrides(estimator, *steps))


def coefficients_row(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    """One row ``intercept, coefficients`` (a handful of model numbers, not data)."""
    return spark.createDataFrame(
        [(float(model.intercept), [float(c) for c in model.coefficients.toArray()])],
        "intercept double, coefficients array<double>",
    )


def settings_row(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    """One row with the settings the model was fitted with and its coefficients."""
    return spark.createDataFrame(
        [
            (
                int(model.getOrDefault("maxIter")),
                float(model.getOrDefault("regParam")),
                float(model.getOrDefault("threshold")),
                float(model.intercept),
                [float(c) for c in model.coefficients.toArray()],
            )
        ],
        "max_iter int, reg_param double, threshold double, intercept double, coefficients array<double>",
    )


def class_probabilities(model, scored: DataFrame) -> DataFrame:
    """Add ``p0`` and ``p1`` from the model's probability vector column."""
    probs = vector_to_array(F.col(model.getOrDefault("probabilityCol")))
    return scored.withColumn("p0", probs[0]).withColumn("p1", probs[1])


def score_logistic(model: LogisticRegressionModel, points: DataFrame) -> DataFrame:
    """``point_id, label, p0, p1, prediction`` (1.0 when p1 exceeds the threshold)."""
    scored = class_probabilities(model, model.transform(points))
    return scored.select("point_id", "label", "p0", "p1", "prediction")


def accuracy(predictions: DataFrame) -> DataFrame:
    """One row ``n, accuracy``: share of rows whose prediction equals the label."""
    hit = (F.col("prediction") == F.col("label")).cast("double")
    return predictions.agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))


def fit_boosted_trees(training: DataFrame, settings: Mapping[str, object] = TREES) -> GBTClassificationModel:
    """Two-class boosted trees: 10 trees of depth at most 3, step size 0.3, seeded."""
    return GBTClassifier(seed=SEED, **settings).fit(training)


def score_trees(model: GBTClassificationModel, rows: DataFrame, *keep: str) -> DataFrame:
    """``keep..., label, prediction, probability`` (probability of class 1)."""
    scored = class_probabilities(model, model.transform(rows))
    return scored.select(*keep, "label", "prediction", F.col("p1").alias("probability"))


@dataclass
class LogisticRun:
    first: LogisticRegressionModel
    second: LogisticRegressionModel
    scored: DataFrame  # point_id, label, p1, prediction (second model, test rows)
    accuracy: DataFrame  # n, accuracy


def logistic_job(points: DataFrame) -> LogisticRun:
    """Fit, refit with overrides, score the test points and measure accuracy."""
    training, test = split_points(labeled_vectors(points))
    first = fit_logistic(training)
    second = fit_logistic_overridden(training)
    scored = score_logistic(second, test)
    return LogisticRun(first, second, scored.drop("p0"), accuracy(scored))


@dataclass
class TreesRun:
    model: GBTClassificationModel
    scored: DataFrame  # label, prediction, probability


def boosted_trees_on_stored(spark: SparkSession, path: str, model_path: str | None = None) -> TreesRun:
    """Train boosted trees on stored ``(label, features)`` rows read by position.

    With ``model_path`` the fitted model is saved there (refusing to
    overwrite an existing model).
    """
    rows = census.stored_vectors(spark, path)
    model = fit_boosted_trees(rows)
    if model_path is not None:
        model.write().save(model_path)
    return TreesRun(model, score_trees(model, rows))


# ---------------------------------------------------------------------------
# Queries over a folder of tables
# ---------------------------------------------------------------------------


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return labeled_vectors(load_table(spark, data_dir, POINTS_TABLE))


def dense_labeled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable points as (label, dense vector) rows of both splits."""
    return _vectors(spark, data_dir)


def logreg_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and coefficients of logistic regression on the training points."""
    training, _ = split_points(_vectors(spark, data_dir))
    return coefficients_row(spark, fit_logistic(training))


def logreg_fit_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings used and coefficients of the refit with merged overrides."""
    training, _ = split_points(_vectors(spark, data_dir))
    return settings_row(spark, fit_logistic_overridden(training))


def logreg_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities and predictions of the refit model on the test points."""
    training, test = split_points(_vectors(spark, data_dir))
    return score_logistic(fit_logistic_overridden(training), test)


def logreg_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of test points the refit model predicts correctly."""
    training, test = split_points(_vectors(spark, data_dir))
    return accuracy(score_logistic(fit_logistic_overridden(training), test))


def boosted_trees_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree predictions for the test points."""
    training, test = split_points(_vectors(spark, data_dir))
    model = fit_boosted_trees(training)
    return score_trees(model, test, "point_id").drop("probability")


def logistic_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of class 1 and prediction for every test point; the accuracy is written beside them."""
    run = logistic_job(load_table(spark, data_dir, POINTS_TABLE))
    out = scratch_path(spark, "logistic-scores")
    run.accuracy.write.parquet(f"{out}/accuracy")
    run.scored.write.parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def boosted_trees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write census feature vectors, then train boosted trees on the stored rows."""
    out = scratch_path(spark, "census-vectors")
    vocab = scratch_path(spark, "census-vocabulary")
    census.prepare_features_job(census.census_parse(spark, data_dir), out, vocab)
    return boosted_trees_on_stored(spark, out, scratch_path(spark, "trees-model")).scored


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# ---------------------------------------------------------------------------

USABLE_POINTS_SQL = """
SELECT point_id, split, label, features FROM dense_points
WHERE label IS NOT NULL AND features IS NOT NULL AND len(features) = 3
  AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND NOT isnan(x)))
"""
