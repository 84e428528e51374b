"""Recommend items that a user has not clicked yet, and check how well that works.

Users whom the click recommender knows get their best-scored items, all others the
most clicked ones. Lists are read only as far as each user needs: someone with n
clicked items finds k new ones among the first k + n, so most users read k rows and
no user is joined with all items.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.catalog import load_table
from shoplens.operators.ranking import rank_in_order
from shoplens.plans import events as ev
from shoplens.plans.recommender import (
    CLICK_PAIRS_SQL,
    TOP_K,
    click_pairs,
    click_tables,
    click_training_job,
    fit_als,
    load_recommender,
    recommend_items_for,
)
from shoplens.session import checkpoint_dir, scratch_path


def _first_new(lists: DataFrame, seen: DataFrame, user: str, item: str, k: int) -> DataFrame:
    """The first ``k`` rows of each user's list, in the order of ``place``, without (user, item) pairs in ``seen``."""
    new = lists.join(seen.select(user, item), [user, item], "left_anti")
    position = F.row_number().over(Window.partitionBy(user).orderBy("place"))
    return new.withColumn("position", position).where(F.col("position") <= k).drop("place")


def best_new_items(model: ALSModel, clicked: DataFrame, k: int = TOP_K) -> DataFrame:
    """``userId, itemId, score, position``: every trained user's best items not among (userId, itemId) of ``clicked``.

    Users are served in groups by the number of items they clicked, up to the next
    power of two, so that only busy users get long lists.
    """
    checkpoint_dir(clicked.sparkSession)
    clicked = clicked.select("userId", "itemId").distinct()
    n = F.coalesce("count", F.lit(0))
    users = (
        model.userFactors.select(F.col("id").alias("userId"))
        .join(clicked.groupBy("userId").count(), "userId", "left")
        .select("userId", F.ceil(F.log2(n + 1)).cast("int").alias("doublings"))
        .checkpoint()
    )
    lists = []
    for row in users.select("doublings").distinct().collect():
        group = users.where(F.col("doublings") == row.doublings)
        lists.append(recommend_items_for(model, group, k + 2**row.doublings - 1))
    if not lists:
        lists.append(recommend_items_for(model, users, k))
    every = lists[0]
    for more in lists[1:]:
        every = every.unionByName(more)
    flat = every.select("userId", F.posexplode("recommendations").alias("place", "best")).select(
        "userId", "place", F.col("best.itemId").alias("itemId"), F.col("best.rating").alias("score")
    )
    return _first_new(flat, clicked, "userId", "itemId", k)


def popular_new_items(users: DataFrame, clicks: DataFrame, k: int = TOP_K) -> DataFrame:
    """``userCode, itemCode, position``: for each of ``users`` the most clicked items that they did not click.

    ``clicks`` has one row (userCode, itemCode) per click; ties go to the smaller code.
    """
    counts = clicks.groupBy("itemCode").count()
    popular = rank_in_order(counts, [F.desc("count"), F.asc("itemCode")], rank_col="place").select("itemCode", "place")
    first = [r.itemCode for r in popular.where(F.col("place") <= k).orderBy("place").collect()]
    seen = clicks.join(users, "userCode", "left_semi").distinct()
    busy = seen.groupBy("userCode").count()
    # Users without a click all get the same k items: no join is needed for them.
    same = F.array(*[F.lit(code) for code in first]).cast("array<string>")
    fresh = users.join(busy, "userCode", "left_anti").select("userCode", F.posexplode(same).alias("at", "itemCode"))
    needed = busy.select("userCode", F.explode(F.sequence(F.lit(1), F.col("count") + k)).alias("place"))
    rest = _first_new(needed.join(popular, "place"), seen, "userCode", "itemCode", k)
    return fresh.select("userCode", "itemCode", (F.col("at") + 1).alias("position")).unionByName(
        rest.select("userCode", "itemCode", "position")
    )


def new_item_recommendations(events: DataFrame, model_path: str, k: int = TOP_K) -> DataFrame:
    """``userCode, position, itemCode, score, source`` for every signed-in user of ``events``.

    ``source`` is 'model' for users with factors in the recommender saved at
    ``model_path``, else 'popular' (then without a score). Equal scores go to the
    smaller item id. Fewer than ``k`` rows mean that no further items exist.
    """
    saved = load_recommender(events.sparkSession, model_path)
    clicks = click_pairs(events)
    clicked = clicks.distinct().join(saved.users, "userCode").join(saved.items, "itemCode")
    by_model = best_new_items(saved.model, clicked, k).join(saved.users, "userId").join(saved.items, "itemId")
    known = saved.model.userFactors.select(F.col("id").alias("userId")).join(saved.users, "userId").select("userCode")
    everyone = events.where(F.col(ev.USER).isNotNull()).select(F.col(ev.USER).alias("userCode")).distinct()
    others = popular_new_items(everyone.join(known, "userCode", "left_anti"), clicks, k)
    return by_model.select("userCode", "position", "itemCode", "score", F.lit("model").alias("source")).unionByName(
        others.select("userCode", "position", "itemCode", F.lit(None).cast("float").alias("score"), F.lit("popular").alias("source"))
    )


def ranking_report(events: DataFrame, past_percent: int = 80, k: int = TOP_K) -> DataFrame:
    """``method, users, new_items, hits, recall``: how many of their next items users find in their lists.

    Clicks are divided in the order of arrival, at an exact position. Users with an
    earlier click are judged by the items that they click later for the first time;
    'model' ranks the earlier items by a recommender fitted on all earlier clicks,
    'popular' by their number of clicks.
    """
    known = events.where(F.col(ev.USER).isNotNull() & F.col("eventVariable.commodity_no").isNotNull())
    clicks = known.where(F.col(ev.NAME) == ev.CLICK_EVENT)
    placed = rank_in_order(clicks, [F.asc("receivedTime"), F.asc("_id")], start=0)
    cut = placed.count() * past_percent // 100
    past, future = placed.where(F.col("rank") < cut), click_pairs(placed.where(F.col("rank") >= cut)).distinct()
    seen = click_pairs(past)
    users = seen.select("userCode").distinct()
    wanted = future.join(seen, ["userCode", "itemCode"], "left_anti").join(users, "userCode", "left_semi").checkpoint()
    judged = wanted.select("userCode").distinct()
    lists = {"popular": popular_new_items(judged, seen, k)}
    if cut:
        tables = click_tables(past)
        best = best_new_items(fit_als(tables.ratings), tables.ratings, k)
        lists["model"] = best.join(tables.users, "userId").join(tables.items, "itemId")
    else:
        lists["model"] = lists["popular"].limit(0)
    rows = []
    for method, listed in lists.items():
        found = listed.select("userCode", "itemCode", F.lit(1).alias("hit"))
        rows.append(
            wanted.join(found, ["userCode", "itemCode"], "left").select("userCode", "hit", F.lit(method).alias("method"))
        )
    # Both methods judge the same users, so one user contributes one row per method here.
    per_user = rows[0].unionByName(rows[1]).groupBy("method", "userCode").agg(F.count("*").alias("n"), F.count("hit").alias("hits"))
    report = per_user.groupBy("method").agg(F.count("*").alias("users"), F.sum("n").alias("new_items"), F.sum("hits").alias("hits"))
    methods = events.sparkSession.createDataFrame([(method,) for method in lists], "method string")
    zero = {c: F.coalesce(c, F.lit(0)) for c in ("users", "new_items", "hits")}
    return (
        methods.join(report, "method", "left")
        .withColumns(zero)
        .withColumn("recall", F.when(F.col("new_items") > 0, F.col("hits") / F.col("new_items")))
    )


def new_item_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the click recommender, then list ten new items for every signed-in user."""
    events = load_table(spark, data_dir, ev.EVENTS_TABLE)
    path = scratch_path(spark, "recommender")
    click_training_job(events, path)
    return new_item_recommendations(events, path)


def recommender_ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of the click recommender and of the popularity list on users' next items."""
    return ranking_report(load_table(spark, data_dir, ev.EVENTS_TABLE))


POPULAR_NEW_ITEMS_SQL = f"""
WITH clicks AS ({CLICK_PAIRS_SQL}),
     popular AS (SELECT itemCode, row_number() OVER (ORDER BY count(*) DESC, itemCode) AS place FROM clicks GROUP BY itemCode),
     users AS (SELECT DISTINCT loginUserId AS userCode FROM custom_events WHERE loginUserId IS NOT NULL)
SELECT userCode, itemCode, row_number() OVER (PARTITION BY userCode ORDER BY place) AS position
FROM users CROSS JOIN popular
WHERE (userCode, itemCode) NOT IN (SELECT (userCode, itemCode) FROM clicks)
QUALIFY position <= {TOP_K}
"""
