"""Find the recommender settings that predict held-out star ratings best."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from shoplens.catalog import load_table
from shoplens.operators.splitting import split_sides
from shoplens.plans.ratings import RATING_ITERATIONS, parse_ratings
from shoplens.plans.recommender import fit_als, rmse, score_pairs
from shoplens.session import checkpoint_dir, scratch_path

RANKS = (5, 10)
REGULARIZATIONS = (0.01, 0.1, 0.3)


def search_settings(ratings: DataFrame, model_path: str) -> DataFrame:
    """``rank, regularization, ratings, rmse, chosen`` for every setting; the chosen model is saved.

    All settings are judged on the same held-out fifth of (userId, movieId) pairs, so
    repeated ratings of a pair never help to predict each other. The model saved is
    fitted on all ratings. Equal errors go to the lower rank, then regularization.
    """
    spark = ratings.sparkSession
    checkpoint_dir(spark)
    ratings = ratings.select("userId", "movieId", "rating").checkpoint()
    training, held_out = split_sides(ratings, ["userId", "movieId"])

    def fit(rows: DataFrame, rank: int, regularization: float):
        return fit_als(rows, item_col="movieId", rank=rank, max_iter=RATING_ITERATIONS, reg=regularization)

    found = []
    for rank, regularization in product(RANKS, REGULARIZATIONS):
        error = rmse(score_pairs(fit(training, rank, regularization), held_out)).first()
        found.append((rank, regularization, error.n, error.rmse))
    best = min(found, key=lambda row: (row[3] is None, row[3] or 0.0, row[0], row[1]))
    fit(ratings, *best[:2]).save(model_path)
    return spark.createDataFrame(
        [(*row, row is best) for row in found],
        "rank int, regularization double, ratings bigint, rmse double, chosen boolean",
    )


def rating_settings_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search settings on the valid lines of the ratings file."""
    ratings = parse_ratings(load_table(spark, data_dir, "rating_lines"), "lenient")
    return search_settings(ratings, scratch_path(spark, "ratings-model"))
