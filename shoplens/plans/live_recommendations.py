"""Recommendations from fresh clicks by a recommender that is not retrained.

The item factors of a saved recommender stay as they are. Each user's own factors are
solved anew from the clicks at hand, which is one small linear system per user, so
people whom the recommender never saw get lists of their own, too.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.plans.new_items import best_new_items
from shoplens.plans.recommender import REGULARIZATION, TOP_K, code_dictionary, load_recommender
from shoplens.session import scratch_path


def user_factors(model: ALSModel, ratings: DataFrame, regularization: float = REGULARIZATION) -> DataFrame:
    """``id, features``: the factors that fit each user's ratings (userId, itemId, rating) best.

    They minimize the squared errors plus ``regularization`` times the number of
    ratings times the squared length. The sums behind each user's equations are
    ordinary aggregates, so a user with very many items needs no room of their own.
    """
    rank = model.rank
    items = model.itemFactors.select(F.col("id").alias("itemId"), F.col("features").cast("array<double>").alias("v"))
    v = F.col("v")
    products = [F.sum(v[i] * v[j]) for i in range(rank) for j in range(i, rank)]
    sides = [F.sum(v[i] * F.col("rating")) for i in range(rank)]
    sums = (
        ratings.join(items, "itemId")
        .groupBy("userId")
        .agg(F.count("*").alias("n"), F.array(*products).alias("squares"), F.array(*sides).alias("sides"))
    )

    @F.pandas_udf("array<float>")
    def solve(n: pd.Series, squares: pd.Series, sides: pd.Series) -> pd.Series:
        matrices = np.zeros((len(n), rank, rank))
        upper = np.triu_indices(rank)
        matrices[:, upper[0], upper[1]] = matrices[:, upper[1], upper[0]] = np.stack(squares)
        matrices += (regularization * n.to_numpy())[:, None, None] * np.eye(rank)
        return pd.Series(list(np.linalg.solve(matrices, np.stack(sides)[:, :, None])[:, :, 0].astype("float32")))

    return sums.select(F.col("userId").alias("id"), solve("n", "squares", "sides").alias("features"))


def with_user_factors(model: ALSModel, factors: DataFrame, path: str) -> ALSModel:
    """The model with other users, saved under the new folder ``path``."""
    model.save(path)
    factors.write.mode("overwrite").parquet(f"{path}/userFactors")
    return ALSModel.load(path)


def live_recommendations(clicks: DataFrame, model_path: str, k: int = TOP_K) -> DataFrame:
    """``userCode, position, itemCode, score``: new items for the users of (userCode, itemCode, clicks).

    Items without factors in the recommender saved at ``model_path`` are neither
    counted nor recommended. Equal scores go to the smaller item id.
    """
    spark = clicks.sparkSession
    saved = load_recommender(spark, model_path)
    trained = saved.items.join(saved.model.itemFactors.select(F.col("id").alias("itemId")), "itemId")
    known = clicks.join(trained, "itemCode").select("userCode", "itemId", F.col("clicks").alias("rating")).checkpoint()
    users = code_dictionary(known, "userCode", "userId")
    ratings = known.join(users, "userCode").select("userId", "itemId", "rating").checkpoint()
    model = with_user_factors(saved.model, user_factors(saved.model, ratings), scratch_path(spark, "live-model"))
    best = best_new_items(model, ratings, k)
    return best.join(users, "userId").join(saved.items, "itemId").select("userCode", "position", "itemCode", "score")
