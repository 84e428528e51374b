"""Structured Streaming over text files that land in a watched folder.

Each micro-batch takes the files that arrived since the last one, oldest
first (``files_per_batch`` caps how many). Lines are counted by their first space-delimited token
inside ``foreachBatch``: a streaming ``groupBy`` would keep cumulative state,
but these counts are per batch. Results are written to one folder per batch
id with overwrite, so a batch that is redone after a failure replaces its
own earlier output instead of adding to it, and the checkpoint makes a
restart skip files that are already done.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.text import first_token

# Files older than this, relative to the newest file seen, would be skipped by
# the file source; backlogs can be older than its one-week default.
MAX_FILE_AGE = "36500d"


def watch_text_files(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    since: dt.datetime | None = None,
    relative_to: str | None = None,
    line_sep: str | None = None,
) -> DataFrame:
    """Streaming ``path, value`` rows of the text files arriving in ``folder``.

    Files already present are read too. ``since`` keeps only files modified
    strictly after it. ``relative_to`` reports paths relative to that folder
    instead of as full URIs. ``line_sep`` fixes the line separator (by default
    ``\\n``, ``\\r\\n`` and ``\\r`` all end a line).
    """
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.text(folder).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified"),
        "value",
    )
    if since is not None:
        lines = lines.where(F.col("modified") > F.lit(since))
    path = F.col("path")
    if relative_to is not None:
        marker = relative_to.rstrip("/") + "/"
        path = F.substring(path, F.instr(path, marker) + F.lit(len(marker)), 1 << 30)
    return lines.select(path.alias("path"), "value")


def first_token_counts(lines: DataFrame) -> DataFrame:
    """``path, token, count``: lines per file and first token (batch-level)."""
    return lines.groupBy("path", first_token(F.col("value")).alias("token")).agg(
        F.count(F.lit(1)).alias("count")
    )


def top_tokens(counts: DataFrame, k: int = 100) -> DataFrame:
    """``path, rank, token, count``: the ``k`` most frequent tokens of each file.

    Ties go to the smaller token. The window is partitioned by file, so each
    task ranks only the tokens of its own files.
    """
    order = Window.partitionBy("path").orderBy(F.desc("count"), F.asc("token"))
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= F.lit(k)).select(
        "path", F.col("rank").cast("int"), "token", "count"
    )


def write_batch(df: DataFrame, out_dir: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's result to ``out_dir/batch_id=<id>``, replacing it."""
    df.write.mode("overwrite").format(fmt).save(f"{out_dir.rstrip('/')}/batch_id={batch_id}")


def start(
    writer, trigger: str | None, shuffle_partitions: int | None, spark: SparkSession
) -> StreamingQuery:
    """Start a query with its trigger and, optionally, its own shuffle partition count.

    A streaming query keeps the shuffle partition count of its first run in
    its checkpoint: stateful operators have that many state stores for the
    life of the checkpoint. ``shuffle_partitions`` sets it for this query
    only; the query runs in a copy of the session taken when it starts, so
    the caller's setting is restored right after.
    """
    writer = with_trigger(writer, trigger)
    if shuffle_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(shuffle_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def with_trigger(writer, trigger: str | None):
    """Process what is available and stop (``None``) or run on a processing-time interval."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def run_token_counts(
    lines: DataFrame,
    out_dir: str,
    checkpoint: str,
    top: int | None = None,
    trigger: str | None = "10 seconds",
    shuffle_partitions: int | None = None,
    report_dir: str | None = None,
    report_rows: int = 100,
) -> StreamingQuery:
    """Start the per-batch first-token count, storing every token of every file.

    ``top`` keeps only the most frequent tokens of each file. ``report_dir``
    gets a separate report of at most ``report_rows`` rows per file, so results
    do not depend on how many files a micro-batch takes.

    ``trigger=None`` processes what is available and stops; otherwise it is
    a processing-time interval such as ``'10 seconds'``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = first_token_counts(batch)
        if top is not None:
            counts = top_tokens(counts, top)
        write_batch(counts, out_dir, batch_id)
        if report_dir is not None:
            stored = batch.sparkSession.read.parquet(f"{out_dir.rstrip('/')}/batch_id={batch_id}")
            write_batch(top_tokens(stored.select("path", "token", "count"), report_rows), report_dir, batch_id)

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return start(writer, trigger, shuffle_partitions, lines.sparkSession)


def run_batch_results(
    stream: DataFrame,
    compute,
    order: list,
    out_dir: str,
    checkpoint: str,
    limit: int = 100,
    trigger: str | None = "10 seconds",
    shuffle_partitions: int | None = None,
) -> StreamingQuery:
    """Store at most ``limit`` rows of ``compute(batch)`` per batch, first in ``order``.

    ``compute`` maps a batch DataFrame to a result DataFrame; the cut is a
    distributed top-k (``orderBy().limit()``), and each batch's rows go to
    ``out_dir/batch_id=<id>``, replaced when the batch is redone.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(compute(batch).orderBy(*order).limit(limit), out_dir, batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return start(writer, trigger, shuffle_partitions, stream.sparkSession)


def read_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """All per-batch results under ``out_dir`` with their ``batch_id`` (bigint)."""
    results = spark.read.parquet(out_dir)
    return results.withColumn("batch_id", F.col("batch_id").cast("long"))


def run_lines_to_table(
    lines: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: str | None = "10 seconds",
    shuffle_partitions: int | None = None,
) -> StreamingQuery:
    """Append arriving lines to a Parquet table (exactly once through the sink's log)."""
    writer = lines.writeStream.format("parquet").option("path", out_dir).option(
        "checkpointLocation", checkpoint
    )
    return start(writer, trigger, shuffle_partitions, lines.sparkSession)
