"""User codes that belong together because they share devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.catalog import load_table
from shoplens.operators.components import connected_components
from shoplens.plans.events import EVENTS_TABLE, USER


def linked_accounts(events: DataFrame) -> DataFrame:
    """``userCode, groupCode, members, devices``: the group of every signed-in user code.

    Codes seen on one device are linked, and links carry on through other codes.
    Each code is tied to the smallest code of its device only, so a device that
    thousands of people use adds one link per code, not one per pair. A group is
    named by its smallest code in code-point order; codes are compared as stored.
    """
    used = events.where(F.col(USER).isNotNull()).select(F.col(USER).alias("userCode"), "deviceId").distinct().checkpoint()
    devices = used.where("deviceId is not null").groupBy("deviceId").agg(F.min("userCode").alias("first"))
    links = used.join(devices, "deviceId").select(F.col("userCode").alias("a"), F.col("first").alias("b"))
    found = connected_components(links).select(F.col("node").alias("userCode"), "component")
    grouped = (
        used.select("userCode")
        .distinct()
        .join(found, "userCode", "left")
        .select("userCode", F.coalesce("component", "userCode").alias("groupCode"))
        .checkpoint()
    )
    members = grouped.groupBy("groupCode").agg(F.count("*").alias("members"))
    # All codes of a device are in one group, so counting each device at its smallest code counts it once.
    per_group = (
        devices.groupBy(F.col("first").alias("userCode"))
        .agg(F.count("*").alias("n"))
        .join(grouped, "userCode")
        .groupBy("groupCode")
        .agg(F.sum("n").alias("devices"))
    )
    return (
        grouped.join(members, "groupCode")
        .join(per_group, "groupCode", "left")
        .select("userCode", "groupCode", "members", F.coalesce("devices", F.lit(0)).alias("devices"))
    )


def linked_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of user codes that share devices, directly or through others."""
    return linked_accounts(load_table(spark, data_dir, EVENTS_TABLE))


LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE used AS (
  SELECT DISTINCT loginUserId AS u, deviceId AS d FROM custom_events WHERE loginUserId IS NOT NULL),
links AS (SELECT DISTINCT a.u AS a, b.u AS b FROM used a JOIN used b USING (d)),
reached AS (SELECT u AS a, u AS b FROM used UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
groups AS (SELECT a AS userCode, min(b) AS groupCode FROM reached GROUP BY a)
SELECT userCode, groupCode, count(*) OVER (PARTITION BY groupCode) AS members, devices
FROM groups JOIN (
  SELECT groupCode, count(DISTINCT d) AS devices FROM groups JOIN used ON u = userCode GROUP BY groupCode)
USING (groupCode)
"""
