"""How customers behave over time: returning users, the way from view to purchase, and re-sent events.

Codes and event names are compared exactly as stored. Repeated events are
collapsed before anything is shuffled by user or item, so a hot account or a
popular item costs one row per map task and day or item, not all of its events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.catalog import load_table
from shoplens.plans.events import CLICK_EVENT, EVENTS_TABLE, NAME, USER

CART_EVENT = "add_to_cart"
PAY_EVENT = "pay_success"
_PAIR = ["userCode", "itemCode"]


def retention(events: DataFrame) -> DataFrame:
    """``first_day, days_after, users, newcomers``: who came back how many days after the first visit.

    Days are UTC dates of ``receivedTime``. ``newcomers`` counts all users with
    that first day, ``users`` those of them active ``days_after`` days later.
    """
    day = F.floor(F.unix_micros("receivedTime") / F.lit(86_400_000_000)).cast("int")
    active = events.where(F.col(USER).isNotNull()).select(USER, day.alias("day")).distinct()
    # A user has at most one row per day here, so the window's groups stay small.
    first = F.min("day").over(Window.partitionBy(USER))
    cohorts = (
        active.select(first.alias("first"), (F.col("day") - first).alias("days_after"))
        .groupBy("first", "days_after")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    newcomers = F.max(F.when(F.col("days_after") == 0, F.col("users")))
    return cohorts.select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("first")).alias("first_day"),
        "days_after",
        "users",
        newcomers.over(Window.partitionBy("first")).alias("newcomers"),
    )


def purchase_funnel(events: DataFrame) -> DataFrame:
    """``itemCode, viewers, carters, buyers``: users who viewed, then carted, then bought each item.

    A cart event counts from the user's first view of the item on, a payment
    from the first cart event that counts; the order is that of the device's
    clock. Events without user, item or time are left out.
    """
    item = F.col("eventVariable").getField("commodity_no")
    known = events.where(F.col(USER).isNotNull() & item.isNotNull() & F.col("time").isNotNull())

    def times(name: str) -> DataFrame:
        return known.where(F.col(NAME) == name).select(
            F.col(USER).alias("userCode"), item.alias("itemCode"), "time"
        )

    def first_since(name: str, earlier: DataFrame, since: str, alias: str) -> DataFrame:
        later = times(name).join(earlier, _PAIR).where(F.col("time") >= F.col(since))
        return later.groupBy(*_PAIR).agg(F.min("time").alias(alias))

    views = times(CLICK_EVENT).groupBy(*_PAIR).agg(F.min("time").alias("viewed"))
    carts = first_since(CART_EVENT, views, "viewed", "carted")
    payments = first_since(PAY_EVENT, carts, "carted", "bought")
    steps = views.join(carts, _PAIR, "left").join(payments, _PAIR, "left")
    return steps.groupBy("itemCode").agg(
        F.count("viewed").alias("viewers"),
        F.count("carted").alias("carters"),
        F.count("bought").alias("buyers"),
    )


def without_resends(events: DataFrame) -> DataFrame:
    """Each event once, as it first arrived, with ``copies``: how often it was received.

    Copies agree in every column but ``_id`` and ``receivedTime``. An event
    without a device time is never taken for a copy, since two such events may
    merely look alike.
    """
    arrival = ["receivedTime", "_id"]
    same = [c for c in events.columns if c not in arrival]
    # Only events without a time carry their own id as a further key.
    alone = F.when(F.col("time").isNull(), F.col("_id")).alias("alone")
    kept = events.groupBy(*same, alone).agg(
        F.min(F.struct(*arrival)).alias("first"), F.count(F.lit(1)).alias("copies")
    )
    columns = [F.col(f"first.{c}") if c in arrival else F.col(c) for c in events.columns]
    return kept.select(*columns, "copies")


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returning users by first day and days since."""
    return retention(load_table(spark, data_dir, EVENTS_TABLE))


def item_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers, carters and buyers of every viewed item."""
    return purchase_funnel(load_table(spark, data_dir, EVENTS_TABLE))


def events_without_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events table without re-sent copies."""
    return without_resends(load_table(spark, data_dir, EVENTS_TABLE))


# Reference SQL (DuckDB) for the queries above.

USER_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT loginUserId AS u, CAST(timezone('UTC', receivedTime) AS DATE) AS day
  FROM custom_events WHERE loginUserId IS NOT NULL),
firsts AS (SELECT u, min(day) AS first_day FROM active GROUP BY u),
sizes AS (SELECT first_day, count(*) AS newcomers FROM firsts GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_after, count(*) AS users,
       any_value(newcomers) AS newcomers
FROM active JOIN firsts USING (u) JOIN sizes USING (first_day) GROUP BY 1, 2
"""

PURCHASE_FUNNEL_SQL = """
WITH e AS (
  SELECT loginUserId AS u, eventVariable.commodity_no AS itemCode, eventName AS name, "time" AS t
  FROM custom_events
  WHERE loginUserId IS NOT NULL AND eventVariable.commodity_no IS NOT NULL AND "time" IS NOT NULL),
v AS (SELECT DISTINCT u, itemCode FROM e WHERE name = 'click_goodsDetails'),
c AS (SELECT * FROM e WHERE name = 'add_to_cart' AND EXISTS (
  SELECT 1 FROM e w WHERE w.name = 'click_goodsDetails' AND w.u = e.u AND w.itemCode = e.itemCode AND w.t <= e.t)),
b AS (SELECT * FROM e WHERE name = 'pay_success' AND EXISTS (
  SELECT 1 FROM c WHERE c.u = e.u AND c.itemCode = e.itemCode AND c.t <= e.t))
SELECT itemCode, count(*) AS viewers,
       count(*) FILTER ((u, itemCode) IN (SELECT (u, itemCode) FROM c)) AS carters,
       count(*) FILTER ((u, itemCode) IN (SELECT (u, itemCode) FROM b)) AS buyers
FROM v GROUP BY itemCode
"""

EVENTS_WITHOUT_RESENDS_SQL = """
SELECT _id, "time", receivedTime, loginUserId, deviceId, sessionId, platform, eventName, eventVariable, copies
FROM (
  SELECT *, count(*) OVER same AS copies,
         row_number() OVER (same ORDER BY receivedTime, _id) AS place
  FROM custom_events
  WINDOW same AS (PARTITION BY "time", loginUserId, deviceId, sessionId, platform, eventName, eventVariable,
                  CASE WHEN "time" IS NULL THEN _id END))
WHERE place = 1
"""
