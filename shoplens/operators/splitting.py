"""Reproducible train/test splits.

``DataFrame.randomSplit`` draws per partition, so the same seed gives other
sides when the input is partitioned differently. ``hash_split`` instead
derives each row's side from a hash of its key columns and a seed: the
result depends only on the row, needs no shuffle and no sort, and can be
recomputed by any SQL engine that has ``md5`` (the first 8 hex digits of
``md5('<seed>:<k1>:<k2>...')`` read as an unsigned 32-bit number, divided by
2^32).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_fraction(keys: Sequence[str], seed: int) -> Column:
    """A number in [0, 1) that depends only on the key values and the seed."""
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys])
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(float(2**32))


def hash_split(
    df: DataFrame,
    keys: Sequence[str],
    train_fraction: float = 0.8,
    seed: int = 42,
    side_col: str = "side",
    sides: tuple[str, str] = ("training", "test"),
) -> DataFrame:
    """Label every row ``sides[0]`` or ``sides[1]``; disjoint and exhaustive."""
    return df.withColumn(
        side_col,
        F.when(hash_fraction(keys, seed) < F.lit(train_fraction), F.lit(sides[0])).otherwise(
            F.lit(sides[1])
        ),
    )


def split_sides(
    df: DataFrame,
    keys: Sequence[str],
    train_fraction: float = 0.8,
    seed: int = 42,
) -> tuple[DataFrame, DataFrame]:
    """The training and test rows of ``hash_split`` as two DataFrames."""
    frac = hash_fraction(keys, seed)
    return df.where(frac < F.lit(train_fraction)), df.where(frac >= F.lit(train_fraction))
