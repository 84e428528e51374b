"""Logistic regression on the leaves of boosted trees, for census records.

Each tree of the ensemble sorts a record into one of its leaves. The regression sees
only these leaves, one 0/1 feature each, so it weighs the rules that the trees found
and stays a linear model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.vectors import encode_features
from shoplens.plans import census
from shoplens.plans.classify import accuracy, class_probabilities, fit_boosted_trees
from shoplens.session import scratch_path
from shoplens.sources.versions import current_version, new_version, publish

ITERATIONS = 10
REGULARIZATION = 0.01


def leaf_features(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``features`` replaced by one 0/1 value for every leaf of every tree."""
    trees = trees.copy({trees.getParam("leafCol"): "_leaves"})
    slots = 2 ** trees.getOrDefault("maxDepth")
    hot = F.flatten(
        F.transform(
            vector_to_array("_leaves"),
            lambda leaf: F.transform(F.sequence(F.lit(0), F.lit(slots - 1)), lambda slot: (slot == leaf).cast("double")),
        )
    )
    return trees.transform(rows).select(*[c for c in rows.columns if c != "features"], array_to_vector(hot).alias("features"))


@dataclass
class LeafRegression:
    vocabulary: DataFrame
    trees: GBTClassificationModel
    regression: LogisticRegressionModel

    def score(self, lines: DataFrame) -> DataFrame:
        """``line, label, probability, prediction`` of the complete records among (line); repeats are kept.

        A label may end in a full stop, as in published test files.
        """
        fields = census.parse_census_lines(lines, keep=["line"])
        clean = census.clean_labeled(fields.withColumn("label", F.regexp_replace("label", r"\.$", "")))
        vectors = census.feature_vectors(clean, self.vocabulary, keep=["line"])
        scored = self.regression.transform(leaf_features(self.trees, vectors))
        probability = F.col("p1").alias("probability")
        return class_probabilities(self.regression, scored).select(
            "line", "label", probability, (F.col("p1") > 0.5).cast("double").alias("prediction")
        )


def fit_leaf_regression(lines: DataFrame, path: str) -> LeafRegression:
    """Fit vocabulary, trees and regression on census lines and save them together under ``path``."""
    features = census.census_features(census.parse_census_lines(lines))
    vectors = features.vectors.checkpoint()
    trees = fit_boosted_trees(vectors)
    regression = LogisticRegression(maxIter=ITERATIONS, regParam=REGULARIZATION).fit(leaf_features(trees, vectors))
    spark = lines.sparkSession
    version = new_version(spark, path)
    features.vocabulary.write.parquet(f"{version}/vocabulary")
    trees.save(f"{version}/trees")
    regression.save(f"{version}/regression")
    publish(spark, version)
    return load_leaf_regression(spark, path)


def load_leaf_regression(spark: SparkSession, path: str) -> LeafRegression:
    """The latest complete models saved under ``path``."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no saved models in {path}")
    return LeafRegression(
        spark.read.parquet(f"{version}/vocabulary"),
        GBTClassificationModel.load(f"{version}/trees"),
        LogisticRegressionModel.load(f"{version}/regression"),
    )


def tree_leaf_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the census training file, write the accuracy on the test file, and return its scores."""
    out = scratch_path(spark, "leaf-regression")
    models = fit_leaf_regression(census.file_lines(spark, data_dir), f"{out}/models")
    models.score(census.file_lines(spark, data_dir, "test")).write.parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    accuracy(scores).write.parquet(f"{out}/accuracy")
    return scores
