"""Compare all members of groups of any size in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_tile_pairs(rows: DataFrame, keys: Sequence[str], member: str, limit: int) -> DataFrame:
    """Cut each group of ``keys`` into tiles of about ``limit`` rows and repeat the rows for each pair of tiles.

    Adds ``tile`` (from a hash of ``member``) and the pair, ``low`` and ``high``. Grouped by
    ``keys``, ``low`` and ``high``, no group holds more than two tiles, and any two
    members of different tiles meet exactly once. Groups within the limit stay as they are.
    """
    full = rows.groupBy(*keys).agg(F.ceil(F.count("*") / limit).alias("_tiles")).where("_tiles > 1")
    return (
        rows.join(full, list(keys), "left")
        .withColumn("_tiles", F.coalesce("_tiles", F.lit(1)))
        .withColumn("tile", F.pmod(F.xxhash64(member), F.col("_tiles")))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)))
        .withColumns({"low": F.least("tile", "_other"), "high": F.greatest("tile", "_other")})
        .drop("_tiles", "_other")
    )
