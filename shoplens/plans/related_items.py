"""Items that the same users clicked: the 'others also viewed' list of every item.

Two items are linked by each user who clicked both. All pairs of a user's items
count, also those of a test account that clicked nearly everything. Writing out the
pairs of such a broad account would take the square of its items, so items that the
same broad accounts clicked form a group: groups are paired instead of items, and
only each group's best items can enter a list without another user's link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.catalog import load_table
from shoplens.operators.tiles import in_tile_pairs
from shoplens.plans import events as ev
from shoplens.plans.recommender import CLICK_PAIRS_SQL, TOP_K, click_pairs
from shoplens.session import checkpoint_dir

#: Users with more items are broad; tasks pair at most about twice as many items.
TILE_ITEMS = 1_000


def linked_items(pairs: DataFrame) -> DataFrame:
    """``itemCode, otherCode, users``: how many users of (userCode, itemCode) have both; one row per order."""
    tiled = in_tile_pairs(pairs.distinct(), ["userCode"], "itemCode", TILE_ITEMS)
    lists = tiled.groupBy("userCode", "low", "high").agg(F.collect_list(F.struct("itemCode", "tile")).alias("items"))
    met = lists.select("low", "high", "items", F.explode("items").alias("a")).select(
        "low", "high", "a", F.explode("items").alias("b")
    )
    # Two items of one tile also share its pairs with other tiles; they count only in their own.
    once = met.where("a.itemCode < b.itemCode and (low = high or a.tile <> b.tile)")
    counted = once.groupBy(F.col("a.itemCode").alias("a"), F.col("b.itemCode").alias("b")).agg(F.count("*").alias("users"))
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return counted.select(both.alias("pair"), "users").select(
        F.col("pair.a").alias("itemCode"), F.col("pair.b").alias("otherCode"), "users"
    )


def _first(rows: DataFrame, k: int, key: str, *order) -> DataFrame:
    """The first ``k`` rows of each ``key`` with their ``position``."""
    place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("position", place).where(F.col("position") <= k)


def _best_of_groups(clickers: DataFrame, k: int) -> DataFrame:
    """``itemCode, otherCode, users``: the ``k`` items that most broad users share with each item.

    ``clickers`` holds each item with ``clickedBy``, its sorted broad users. A group is
    named by its least item, so its place among groups is also that of its first item.
    """
    groups = clickers.groupBy("clickedBy").agg(F.min("itemCode").alias("group"))
    members = clickers.join(groups, "clickedBy").select("group", "itemCode")
    between = linked_items(groups.select(F.explode("clickedBy").alias("userCode"), F.col("group").alias("itemCode")))
    within = groups.select("group", F.col("group").alias("other"), F.size("clickedBy").cast("long").alias("users"))
    # One more than asked for, because an item is not its own neighbour.
    nearest = _first(between.toDF("group", "other", "users").union(within), k + 1, "group", F.desc("users"), "other")
    firsts = _first(members, k + 1, "group", "itemCode").select(F.col("group").alias("other"), F.col("itemCode").alias("otherCode"))
    best = _first(nearest.drop("position").join(firsts, "other"), k + 1, "group", F.desc("users"), "otherCode")
    return members.join(best, "group").where("itemCode <> otherCode").select("itemCode", "otherCode", "users")


def clicked_together(events: DataFrame, k: int = TOP_K) -> DataFrame:
    """``itemCode, position, otherCode, users``: the ``k`` items that most users clicked as well."""
    checkpoint_dir(events.sparkSession)
    pairs = click_pairs(events).select("userCode", "itemCode").distinct().checkpoint()
    broad = pairs.groupBy("userCode").count().where(F.col("count") > TILE_ITEMS).select("userCode")
    clickers = (
        pairs.join(broad, "userCode", "left_semi")
        .groupBy("itemCode")
        .agg(F.sort_array(F.collect_list("userCode")).alias("clickedBy"))
        .checkpoint()
    )
    shared = F.coalesce(F.size(F.array_intersect("clickedBy", "otherClickedBy")), F.lit(0))
    linked = (
        linked_items(pairs.join(broad, "userCode", "left_anti"))
        .join(clickers, "itemCode", "left")
        .join(clickers.toDF("otherCode", "otherClickedBy"), "otherCode", "left")
        .select("itemCode", "otherCode", (F.col("users") + F.greatest(shared, F.lit(0))).alias("users"))
    )
    # A pair found both ways has its full count among the linked ones.
    every = linked.union(_best_of_groups(clickers, k)).groupBy("itemCode", "otherCode").agg(F.max("users").alias("users"))
    return _first(every, k, "itemCode", F.desc("users"), "otherCode").select("itemCode", "position", "otherCode", "users")


def items_clicked_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every clicked item, the ten items most often clicked by the same users."""
    return clicked_together(load_table(spark, data_dir, ev.EVENTS_TABLE))


CLICKED_TOGETHER_SQL = f"""
WITH pairs AS (SELECT DISTINCT userCode, itemCode FROM ({CLICK_PAIRS_SQL}))
SELECT a.itemCode,
       CAST(row_number() OVER (PARTITION BY a.itemCode ORDER BY count(*) DESC, b.itemCode) AS INTEGER) AS position,
       b.itemCode AS otherCode, count(*) AS users
FROM pairs a JOIN pairs b ON a.userCode = b.userCode AND a.itemCode <> b.itemCode
GROUP BY a.itemCode, b.itemCode
QUALIFY position <= {TOP_K}
"""
