"""Leaf regression on census records and the search for rating settings."""

from __future__ import annotations

import os

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from shoplens.plans import census, leaf_regression, rating_settings
from shoplens.session import scratch_path


def test_leaf_regression_beats_the_commoner_label(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    scores = leaf_regression.tree_leaf_regression_job(spark, data_dir).cache()
    lines = census.file_lines(spark, data_dir, "test")
    kept = census.parse_census_lines(lines, keep=["line"]).drop("fnlwgt").na.drop("any").select("line")
    assert scores.select("line").exceptAll(kept).isEmpty() and kept.exceptAll(scores.select("line")).isEmpty()
    right, positive = scores.agg(F.avg((F.col("label") == F.col("prediction")).cast("int")), F.avg("label")).first()
    assert right > max(positive, 1 - positive)
    assert scores.where("label <> if(regexp_replace(line, '[.]? *$', '') like '%, <=50K', 0, 1)").isEmpty()
    per_line = scores.groupBy("line").agg(F.countDistinct("probability").alias("n"))
    assert per_line.where("n > 1").isEmpty()


def test_every_record_reaches_one_leaf_per_tree(spark, data_root):
    lines = census.file_lines(spark, os.path.join(data_root, "sf0.001"))
    path = scratch_path(spark, "leaves")
    models = leaf_regression.fit_leaf_regression(lines, path)
    clean = census.clean_labeled(census.parse_census_lines(lines))
    rows = leaf_regression.leaf_features(models.trees, census.feature_vectors(clean, models.vocabulary)).collect()
    assert rows and all(sum(r.features) == models.trees.getNumTrees for r in rows)


def test_settings_without_a_scorable_rating(spark):
    one = spark.createDataFrame([(1, 1, 3.0)], "userId int, movieId int, rating float")
    rows = rating_settings.search_settings(one, scratch_path(spark, "settings")).collect()
    assert [r.chosen for r in rows] == [True] + [False] * 5
    assert {(r.ratings, r.rmse) for r in rows} == {(0, None)}
