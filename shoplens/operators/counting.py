"""Counting operators.

All of them are plain ``groupBy().count()`` aggregations, which Spark runs as
a partial aggregate before the shuffle and a final one after it. A hot key
(one account holding a large share of all rows) therefore leaves each map task
as a single partial count instead of as millions of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def group_count(df: DataFrame, *keys: str, count_col: str = "count") -> DataFrame:
    """Rows per key; a null key is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def count_at_least(counts: DataFrame, n: int, count_col: str = "count") -> DataFrame:
    """Keep groups whose count is at least ``n`` (SQL ``HAVING count >= n``)."""
    return counts.where(F.col(count_col) >= F.lit(n))


def one_row(spark: SparkSession, **values: Column) -> DataFrame:
    """A one-row DataFrame of named scalar columns (typically scalar subqueries)."""
    return spark.range(1).select(*[value.alias(name) for name, value in values.items()])


def table_sizes(**tables: DataFrame) -> DataFrame:
    """One row holding the row count of every named table, one column each.

    Each count is its own aggregate, evaluated as a scalar subquery.
    """
    if not tables:
        raise ValueError("table_sizes needs at least one table")
    spark = next(iter(tables.values())).sparkSession
    return one_row(
        spark,
        **{name: t.agg(F.count(F.lit(1))).scalar() for name, t in tables.items()},
    )
