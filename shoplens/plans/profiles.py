"""One current profile per user, kept up to date by merging each new load of events.

A merge reads the stored profiles and the new events only. Profiles keep the days a
user was active, not just their number, so loads may overlap in time and come in any
order. The names of merged loads are stored with the profiles, as one version: a load
that is delivered again is recognised, and readers see the old profiles until the new
ones are complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.customers import PAY_EVENT
from shoplens.plans.events import NAME, USER
from shoplens.sources.versions import current_version, new_version, publish


def profile_parts(events: DataFrame) -> DataFrame:
    """Mergeable profiles of the users in some events: one row per non-null user code.

    ``days`` holds the user's distinct UTC dates as days since 1970, ``latest`` the
    last row with a platform.
    """
    day = F.floor(F.unix_micros("receivedTime") / F.lit(86_400_000_000)).cast("int")
    latest = F.struct("receivedTime", "_id", "platform")
    return (
        events.where(F.col(USER).isNotNull())
        .groupBy(F.col(USER).alias("userCode"))
        .agg(
            F.min("receivedTime").alias("firstSeen"),
            F.max("receivedTime").alias("lastSeen"),
            F.collect_set(day).alias("days"),
            F.count("*").alias("events"),
            F.count_if(F.coalesce(F.col(NAME) == PAY_EVENT, F.lit(False))).alias("payments"),
            F.max(F.when(F.col("platform").isNotNull(), latest)).alias("latest"),
        )
    )


def merge_parts(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The profiles of two disjoint sets of events as one."""
    return (
        stored.unionByName(new)
        .groupBy("userCode")
        .agg(
            F.min("firstSeen").alias("firstSeen"),
            F.max("lastSeen").alias("lastSeen"),
            F.array_distinct(F.flatten(F.collect_list("days"))).alias("days"),
            F.sum("events").alias("events"),
            F.sum("payments").alias("payments"),
            F.max("latest").alias("latest"),
        )
    )


def merge_load(events: DataFrame, load: str, path: str) -> bool:
    """Merge the events of a named load into the profiles stored under ``path``.

    Returns False, and changes nothing, if a load of that name was merged before.
    """
    spark = events.sparkSession
    parts = profile_parts(events)
    loads = spark.createDataFrame([(load,)], "load string")
    before = current_version(spark, path)
    if before is not None:
        merged = spark.read.parquet(f"{before}/loads")
        if merged.where(F.col("load") == load).head(1):
            return False
        loads = merged.unionByName(loads).coalesce(1)
        parts = merge_parts(spark.read.parquet(f"{before}/profiles"), parts)
    version = new_version(spark, path)
    parts.write.parquet(f"{version}/profiles")
    loads.write.parquet(f"{version}/loads")
    publish(spark, version)
    return True


def user_profiles(spark: SparkSession, path: str) -> DataFrame:
    """``userCode, firstSeen, lastSeen, activeDays, events, payments, platform`` as last stored."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no stored profiles in {path}")
    return spark.read.parquet(f"{version}/profiles").select(
        "userCode",
        "firstSeen",
        "lastSeen",
        F.size("days").alias("activeDays"),
        "events",
        "payments",
        F.col("latest.platform").alias("platform"),
    )


USER_PROFILES_SQL = """
SELECT loginUserId AS userCode, min(receivedTime) AS firstSeen, max(receivedTime) AS lastSeen,
       CAST(count(DISTINCT CAST(timezone('UTC', receivedTime) AS DATE)) AS INTEGER) AS activeDays, count(*) AS events,
       count(*) FILTER (eventName = 'pay_success') AS payments,
       arg_max(platform, (receivedTime, _id)) FILTER (platform IS NOT NULL) AS platform
FROM custom_events WHERE loginUserId IS NOT NULL GROUP BY loginUserId
"""
