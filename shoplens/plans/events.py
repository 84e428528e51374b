"""Reports over tracked app events (the ``custom_events`` table).

Codes and names are compared exactly as stored: case, white space and
Unicode all matter, so ``'ugc_video '`` and ``'ugc_video'`` are different
event names and ``' 42'`` and ``'42'`` are different users. A missing user
code forms one group of its own, which competes in rankings like any code.

Every count is a partial-then-final ``groupBy`` aggregate, so a hot account
costs one partial row per map task rather than a skewed shuffle partition.
Rankings use ``orderBy().limit()`` (a distributed top-k) when they are cut,
and ``rank_in_order`` (range partitioning plus per-partition offsets) when
every group is ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.catalog import load_table
from shoplens.operators.counting import count_at_least, group_count
from shoplens.operators.ranking import rank_in_order, top_k
from shoplens.sources.paths import check_save_targets

EVENTS_TABLE = "custom_events"
VIDEO_EVENT = "ugc_video"
CLICK_EVENT = "click_goodsDetails"
USER = "loginUserId"
NAME = "eventName"

# ---------------------------------------------------------------------------
# DataFrame functions
# ---------------------------------------------------------------------------


def events_named(events: DataFrame, name: str = VIDEO_EVENT) -> DataFrame:
    """Time, user, name and payload of every event whose name equals ``name``."""
    return events.where(F.col(NAME) == F.lit(name)).select(
        "_id", "time", USER, NAME, "eventVariable"
    )


def events_per_user(events: DataFrame) -> DataFrame:
    """``loginUserId, count``: tracked events per user code."""
    return group_count(events, USER)


def _largest_counts(counts: DataFrame, key: str, k: int) -> DataFrame:
    order = [F.desc("count"), F.asc_nulls_first(key)]
    return top_k(counts, order, k).select(F.col("rank").cast("int"), key, "count")


def busiest_users(events: DataFrame, k: int = 100) -> DataFrame:
    """``rank, loginUserId, count`` of the ``k`` users with most events.

    Ties go to the smaller code; the missing code sorts first.
    """
    return _largest_counts(events_per_user(events), USER, k)


def users_with_min_events(events: DataFrame, n: int = 10) -> DataFrame:
    """``loginUserId, count`` of users with at least ``n`` events."""
    return count_at_least(events_per_user(events), n)


def active_user_count(events: DataFrame, n: int = 10) -> DataFrame:
    """One row ``n, active``: how many users have at least ``n`` events."""
    return users_with_min_events(events, n).agg(
        F.lit(n).cast("int").alias("n"), F.count(F.lit(1)).alias("active")
    )


def events_per_name(events: DataFrame) -> DataFrame:
    """``eventName, count``: tracked events per event name."""
    return group_count(events, NAME)


def top_event_names(events: DataFrame, k: int = 100) -> DataFrame:
    """``rank, eventName, count`` of the ``k`` most frequent names, ties by name."""
    return _largest_counts(events_per_name(events), NAME, k)


def event_counts_ascending(events: DataFrame) -> DataFrame:
    """``rank, eventName, c``: every name with its count, rarest first."""
    counts = group_count(events, NAME, count_col="c")
    ranked = rank_in_order(counts, [F.asc("c"), F.asc_nulls_first(NAME)])
    return ranked.select(F.col("rank").cast("int"), NAME, "c")


def distinct_user_codes(events: DataFrame) -> DataFrame:
    """Every user code seen once, the missing code included."""
    return events.select(USER).distinct()


def user_sketches(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """``eventName, sketch``: a HyperLogLog sketch of the signed-in users per name.

    Sketches are built map-side and merged after the shuffle, so each name
    costs a fixed few kilobytes of shuffle whatever its volume. Stored
    sketches (say, one per day) can be merged later with ``hll_union_agg``.
    Missing user codes are not counted.
    """
    return events.groupBy(NAME).agg(F.hll_sketch_agg(USER, lg_k).alias("sketch"))


def approx_distinct_users_per_event(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """``eventName, users``: estimated distinct signed-in users per name.

    With ``lg_k=14`` the relative standard error is about 0.8%.
    """
    sketches = user_sketches(events, lg_k)
    return sketches.select(NAME, F.hll_sketch_estimate("sketch").alias("users"))


def extract_clicks(events: DataFrame, name: str = CLICK_EVENT) -> DataFrame:
    """``_id, userCode, itemCode, time`` of product-detail clicks.

    The item comes from the nested payload; a missing payload or field gives
    a null item. Nothing is trimmed.
    """
    return events.where(F.col(NAME) == F.lit(name)).select(
        "_id",
        F.col(USER).alias("userCode"),
        F.col("eventVariable").getField("commodity_no").alias("itemCode"),
        "time",
    )


def top_clicked_items(events: DataFrame, k: int = 100) -> DataFrame:
    """``rank, itemCode, clicks, users``: the ``k`` most clicked item codes.

    ``users`` counts distinct signed-in clickers. This popularity list serves
    users the recommender has no factors for. Clicks without an item code are
    left out; codes are kept exactly as stored. Ties go to the smaller code.
    """
    clicked = extract_clicks(events).where(F.col("itemCode").isNotNull())
    # Distinct (item, user) pairs first, so no per-item user set is gathered.
    pairs = clicked.groupBy("itemCode", "userCode").agg(F.count(F.lit(1)).alias("n"))
    per_item = pairs.groupBy("itemCode").agg(
        F.sum("n").alias("clicks"), F.count("userCode").alias("users")
    )
    order = [F.desc("clicks"), F.asc("itemCode")]
    return top_k(per_item, order, k).select(
        F.col("rank").cast("int"), "itemCode", "clicks", "users"
    )


def daily_event_volume(events: DataFrame) -> DataFrame:
    """``day, events, users``: events and distinct signed-in users per arrival day (UTC).

    Days come from ``receivedTime``, which is always set, rather than the
    device clock. Distinct users are counted from distinct (day, user) pairs,
    so no day's user set is gathered in one place.
    """
    # Whole days since the epoch, so the UTC day does not depend on the session time zone.
    epoch_day = F.floor(F.unix_micros("receivedTime") / F.lit(86_400_000_000)).cast("int")
    day = F.date_add(F.lit("1970-01-01").cast("date"), epoch_day)
    dated = events.select(day.alias("day"), USER)
    per_user = dated.groupBy("day", USER).agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("day").agg(
        F.sum("n").alias("events"), F.count(USER).alias("users")
    )


def event_report(events: DataFrame, k: int = 100, min_events: int = 10) -> DataFrame:
    """The event report as one table ``section, rank, key, count``.

    Sections: ``top_users`` (the ``k`` busiest user codes), ``active_users``
    (one row: users with at least ``min_events`` events) and
    ``top_event_names`` (the ``k`` most frequent names). Events are counted
    once per user and name; all sections add up those counts, and Spark reuses
    their shuffle within the one plan, so the events are read once.
    """
    pairs = group_count(events, USER, NAME)
    per_user = pairs.groupBy(USER).agg(F.sum("count").alias("count"))
    per_name = pairs.groupBy(NAME).agg(F.sum("count").alias("count"))
    users = _largest_counts(per_user, USER, k).select(
        F.lit("top_users").alias("section"), "rank", F.col(USER).alias("key"), "count"
    )
    active = count_at_least(per_user, min_events).agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("active_users").alias("section"),
        F.lit(1).alias("rank"),
        F.lit(None).cast("string").alias("key"),
        "count",
    )
    names = _largest_counts(per_name, NAME, k).select(
        F.lit("top_event_names").alias("section"), "rank", F.col(NAME).alias("key"), "count"
    )
    return users.unionByName(active).unionByName(names)


def event_report_job(events: DataFrame, out_path: str | None = None) -> dict[str, DataFrame]:
    """The whole event report: the ranked sections and the video-event listing.

    With ``out_path`` both are written there as Parquet (``report`` and
    ``video_events``), failing if either exists, and read back.
    """
    outputs = {"report": event_report(events), "video_events": events_named(events, VIDEO_EVENT)}
    if out_path is None:
        return outputs
    spark = events.sparkSession
    root = out_path.rstrip("/")
    check_save_targets(spark, [f"{root}/{name}" for name in outputs], "error")
    for name, df in outputs.items():
        df.write.parquet(f"{root}/{name}")
    return {name: spark.read.parquet(f"{root}/{name}") for name in outputs}


# ---------------------------------------------------------------------------
# Queries over a folder of tables
# ---------------------------------------------------------------------------


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, EVENTS_TABLE)


def ugc_video_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time, user, name and payload of every ``ugc_video`` event."""
    return events_named(_events(spark, data_dir), VIDEO_EVENT)


def user_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked events per user code (missing code as one group)."""
    return events_per_user(_events(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 user codes with the most events, ranked."""
    return busiest_users(_events(spark, data_dir), 100)


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many user codes have at least 10 events."""
    return active_user_count(_events(spark, data_dir), 10)


def users_with_ten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """User codes with at least 10 events, with their counts."""
    return users_with_min_events(_events(spark, data_dir), 10)


def event_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked events per event name."""
    return events_per_name(_events(spark, data_dir))


def top_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent event names, ranked."""
    return top_event_names(_events(spark, data_dir), 100)


def names_rarest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event name with its count, ranked rarest first."""
    return event_counts_ascending(_events(spark, data_dir))


def user_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct user codes, the missing code included."""
    return distinct_user_codes(_events(spark, data_dir))


def signed_in_users_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct signed-in users per event name."""
    return approx_distinct_users_per_event(_events(spark, data_dir))


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-detail clicks as user code, item code and time."""
    return extract_clicks(_events(spark, data_dir))


def most_clicked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most clicked item codes with their clicks and distinct clickers."""
    return top_clicked_items(_events(spark, data_dir), 100)


def events_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct signed-in users per arrival day."""
    return daily_event_volume(_events(spark, data_dir))


def report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event report: busiest users, active users, top event names."""
    return event_report(_events(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the queries above return
# ---------------------------------------------------------------------------

VIDEO_EVENTS_SQL = """
SELECT _id, "time", loginUserId, eventName, eventVariable
FROM custom_events WHERE eventName = 'ugc_video'
"""

EVENTS_PER_USER_SQL = """
SELECT loginUserId, count(*) AS count FROM custom_events GROUP BY loginUserId
"""

BUSIEST_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, loginUserId ASC NULLS FIRST) AS INTEGER) AS rank,
       loginUserId, count
FROM (SELECT loginUserId, count(*) AS count FROM custom_events GROUP BY loginUserId)
ORDER BY rank LIMIT 100
"""

ACTIVE_USER_COUNT_SQL = """
SELECT CAST(10 AS INTEGER) AS n, count(*) AS active
FROM (SELECT loginUserId FROM custom_events GROUP BY loginUserId HAVING count(*) >= 10)
"""

USERS_WITH_MIN_EVENTS_SQL = """
SELECT loginUserId, count(*) AS count FROM custom_events
GROUP BY loginUserId HAVING count(*) >= 10
"""

EVENTS_PER_NAME_SQL = """
SELECT eventName, count(*) AS count FROM custom_events GROUP BY eventName
"""

TOP_EVENT_NAMES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, eventName ASC NULLS FIRST) AS INTEGER) AS rank,
       eventName, count
FROM (SELECT eventName, count(*) AS count FROM custom_events GROUP BY eventName)
ORDER BY rank LIMIT 100
"""

EVENT_COUNTS_ASCENDING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY c ASC, eventName ASC NULLS FIRST) AS INTEGER) AS rank,
       eventName, c
FROM (SELECT eventName, count(*) AS c FROM custom_events GROUP BY eventName)
"""

DISTINCT_USER_CODES_SQL = """
SELECT DISTINCT loginUserId FROM custom_events
"""

CLICKS_SQL = """
SELECT _id, loginUserId AS userCode, eventVariable.commodity_no AS itemCode, "time"
FROM custom_events WHERE eventName = 'click_goodsDetails'
"""

TOP_CLICKED_ITEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, itemCode) AS INTEGER) AS rank,
       itemCode, clicks, users
FROM (SELECT eventVariable.commodity_no AS itemCode, count(*) AS clicks,
             count(DISTINCT loginUserId) AS users
      FROM custom_events
      WHERE eventName = 'click_goodsDetails' AND eventVariable.commodity_no IS NOT NULL
      GROUP BY 1)
ORDER BY rank LIMIT 100
"""

DAILY_EVENT_VOLUME_SQL = """
SELECT CAST(timezone('UTC', receivedTime) AS DATE) AS day, count(*) AS events,
       count(DISTINCT loginUserId) AS users
FROM custom_events GROUP BY 1
"""

EVENT_REPORT_SQL = """
WITH per_user AS (SELECT loginUserId, count(*) AS c FROM custom_events GROUP BY loginUserId),
     per_name AS (SELECT eventName, count(*) AS c FROM custom_events GROUP BY eventName)
SELECT * FROM (
  SELECT 'top_users' AS section,
         CAST(row_number() OVER (ORDER BY c DESC, loginUserId ASC NULLS FIRST) AS INTEGER) AS rank,
         loginUserId AS "key", c AS count
  FROM per_user ORDER BY rank LIMIT 100)
UNION ALL
SELECT 'active_users', 1, NULL, (SELECT count(*) FROM per_user WHERE c >= 10)
UNION ALL
SELECT * FROM (
  SELECT 'top_event_names',
         CAST(row_number() OVER (ORDER BY c DESC, eventName ASC NULLS FIRST) AS INTEGER),
         eventName, c
  FROM per_name ORDER BY 2 LIMIT 100)
"""
