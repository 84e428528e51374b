"""Global ordering operators that never funnel a whole table through one task.

``rank_in_order`` numbers every row of a DataFrame 1..n (or 0..n-1) in a
total order. A window without ``partitionBy`` would move all rows into a
single task; instead the rows are range-partitioned on the order keys,
sorted inside each partition and numbered there. The row count of each
partition (one number per partition, so bounded by the partition count, not
by the data) is summed once into offsets, which turn local positions into
global ones with a plain projection.

The range-partitioned rows are checkpointed into the session's shared
checkpoint folder before they are counted: range bounds come from sampling,
and a recomputation after a lost executor could draw other bounds, which
would make the counts disagree with the positions.

``top_k`` ranks only the ``k`` survivors of ``orderBy().limit(k)``, which
Spark runs as a per-partition top-k followed by a merge of at most
``k * partitions`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import checkpoint_dir

# monotonically_increasing_id() keeps the partition index in the bits above 33.
_ROW_BITS = 33


def _names(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def rank_in_order(
    df: DataFrame,
    order: Sequence[Column | str],
    rank_col: str = "rank",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col`` = consecutive position of each row in ``order``.

    Ties receive distinct consecutive numbers in an unspecified order, so
    pass a total order (for example, ending with a unique key) when the
    numbering must be reproducible.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    order_cols = _names(order)
    # Without an explicit count, adaptive execution sizes the range shuffle
    # (few partitions for a small table, the configured number for a big one).
    spread = df.repartitionByRange(partitions, *order_cols) if partitions else df.repartitionByRange(*order_cols)
    placed = (
        spread.sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per partition: bounded by the partition count, not by the data.
    sizes = {
        r["_part"]: r["_size"]
        for r in placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size")).collect()
    }
    offsets, total = [], 0
    for part in range(max(sizes, default=-1) + 1):
        offsets.append(total)
        total += sizes.get(part, 0)
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets] or [F.lit(0)]), F.col("_part") + 1)
    local = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    ranked = placed.withColumn(rank_col, (offset.cast("long") + local + F.lit(start)).cast("long"))
    return ranked.drop("_part", "_row")


def top_k(
    df: DataFrame,
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered 1..k in ``rank_col``."""
    order_cols = _names(order)
    head = df.orderBy(*order_cols).limit(k)
    # At most k rows reach this window, so one partition is enough.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)))
