"""The entry point, such as search or push, that led a buyer to each payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.catalog import load_table
from shoplens.plans.customers import EVENTS_WITHOUT_RESENDS_SQL, PAY_EVENT, without_resends
from shoplens.plans.events import CLICK_EVENT, EVENTS_TABLE, NAME, USER


def payment_entries(events: DataFrame) -> DataFrame:
    """``paymentId, userCode, paidAt, clickId, source``: each payment with its buyer's latest product click.

    Only clicks that carry a source count, whatever the item, and none after the
    payment; of clicks at the same time the largest id wins. Re-sent events count
    once; events without user or time are left out.

    A user's events are compared hour by hour. Earlier hours are present as their
    latest click only, so an account with a tenth of all events is spread over tasks.
    """
    source = F.col("eventVariable").getField("source")
    is_click = (F.col(NAME) == CLICK_EVENT) & source.isNotNull()
    # Copies agree in all that is asked here, so other events can go before copies are collapsed.
    asked = events.where(F.col(USER).isNotNull() & F.col("time").isNotNull() & ((F.col(NAME) == PAY_EVENT) | is_click))
    steps = without_resends(asked).select(
        "_id",
        F.col(USER).alias("userCode"),
        "time",
        F.floor(F.unix_seconds("time") / 3600).alias("hour"),
        F.when(is_click, F.struct("time", "_id", source.alias("source"))).alias("click"),
    )
    before = Window.partitionBy("userCode").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = steps.groupBy("userCode", "hour").agg(F.max("click").alias("last")).withColumn("earlier", F.max("last").over(before))
    # The default frame of an ordered window takes in all events of the same time.
    until_now = F.max("click").over(Window.partitionBy("userCode", "hour").orderBy("time"))
    entry = F.coalesce("within", "earlier")
    return (
        steps.withColumn("within", until_now)
        .where("click is null")
        .join(hours.select("userCode", "hour", "earlier"), ["userCode", "hour"])
        .withColumn("entry", entry)
        .select(
            F.col("_id").alias("paymentId"),
            "userCode",
            F.col("time").alias("paidAt"),
            F.col("entry._id").alias("clickId"),
            F.col("entry.source").alias("source"),
        )
    )


def payment_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment with the entry point through which the buyer last opened a product."""
    return payment_entries(load_table(spark, data_dir, EVENTS_TABLE))


PAYMENT_SOURCES_SQL = f"""
WITH e AS (SELECT * FROM ({EVENTS_WITHOUT_RESENDS_SQL}) WHERE loginUserId IS NOT NULL AND "time" IS NOT NULL),
clicks AS (
  SELECT loginUserId AS u, "time" AS t, _id, eventVariable.source AS source FROM e
  WHERE eventName = 'click_goodsDetails' AND eventVariable.source IS NOT NULL)
SELECT p._id AS paymentId, p.loginUserId AS userCode, p."time" AS paidAt,
       arg_max(c._id, (c.t, c._id)) AS clickId, arg_max(c.source, (c.t, c._id)) AS source
FROM e p LEFT JOIN clicks c ON c.u = p.loginUserId AND c.t <= p."time"
WHERE p.eventName = 'pay_success' GROUP BY ALL
"""
