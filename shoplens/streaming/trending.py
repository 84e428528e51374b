"""The items that most users clicked in the last hours, for every hour of the message stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.streaming.files import read_batches, write_batch
from shoplens.streaming.messages import clicks, message_values, run_on_new_records

WINDOW_HOURS = 24
TOP_K = 10
_CELL = ["itemCode", "userCode", "hour"]


def run_hourly_clicks(
    records: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: str | None = "10 seconds",
    shuffle_partitions: int | None = None,
) -> StreamingQuery:
    """Count the clicks of every user, item and hour of arrival (UTC), each record once.

    Late records are counted in their own hour, however late they come.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        hour = F.floor(F.unix_seconds("timestamp") / 3600).alias("hour")
        counts = clicks(message_values(batch)).groupBy("itemCode", "userCode", hour).agg(F.count("*").alias("clicks"))
        write_batch(counts, out_dir, batch_id)

    return run_on_new_records(records, handle, checkpoint, trigger, shuffle_partitions)


def trending_items(hourly: DataFrame, k: int = TOP_K, hours: int = WINDOW_HOURS) -> DataFrame:
    """``windowEnd, position, itemCode, users, clicks``: the ``k`` first items of the ``hours`` before every full hour.

    Items stand in the order of their distinct users, then clicks, then code. A user
    counts in a window at the latest of their hours in it. So each hour of a user is
    counted for the windows up to their next one, and users are summed per item and
    hour before the rows are multiplied by the windows.
    """
    cells = hourly.groupBy(*_CELL).agg(F.sum("clicks").alias("clicks"))
    following = F.lead("hour").over(Window.partitionBy("itemCode", "userCode").orderBy("hour"))
    span = F.least(F.coalesce(following - F.col("hour"), F.lit(hours)), F.lit(hours))
    spans = cells.withColumn("span", span).groupBy("itemCode", "hour", "span")
    later = F.explode(F.sequence(F.lit(1), F.lit(hours))).alias("later")
    windows = (
        spans.agg(F.count("*").alias("users"), F.sum("clicks").alias("clicks"))
        .select("*", later)
        .groupBy("itemCode", (F.col("hour") + F.col("later")).alias("end"))
        .agg(F.sum(F.when(F.col("later") <= F.col("span"), F.col("users"))).alias("users"), F.sum("clicks").alias("clicks"))
    )
    best = Window.partitionBy("end").orderBy(F.desc("users"), F.desc("clicks"), "itemCode")
    return (
        windows.withColumn("position", F.row_number().over(best))
        .where(F.col("position") <= k)
        .select(F.timestamp_seconds(F.col("end") * 3600).alias("windowEnd"), "position", "itemCode", "users", "clicks")
    )


def current_trending_items(spark: SparkSession, out_dir: str) -> DataFrame:
    """Trending items from all batches that ``run_hourly_clicks`` has written so far."""
    return trending_items(read_batches(spark, out_dir))
