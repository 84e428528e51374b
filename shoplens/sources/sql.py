"""Spark SQL over named DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_tables(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run any SQL text in which the given DataFrames are tables with their plain names.

    The names are views only while the text is analysed. A name that the session
    already uses for a temporary view is an error.
    """
    created = []
    try:
        for name, table in tables.items():
            table.createTempView(name)
            created.append(name)
        return spark.sql(query)
    finally:
        for name in created:
            spark.catalog.dropTempView(name)


def register_views(**tables: DataFrame) -> None:
    """Register session temp views; a name already taken is an error."""
    for name, table in tables.items():
        table.createTempView(name)
