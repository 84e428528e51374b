"""Readers and writers for the file formats the jobs consume and produce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplens.sources.paths import check_save_targets


def read_json_lines(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame:
    """JSON lines; the schema is inferred when none is given, absent fields are null."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_csv_with_header(
    spark: SparkSession,
    path: str,
    keep_as_text: Sequence[str] = (),
    multiline: bool = False,
    sampling_ratio: float = 1.0,
) -> DataFrame:
    """CSV files with a header row and inferred column types.

    Columns named in ``keep_as_text`` are read as strings whatever their
    values look like, so codes such as ``' 42'`` or ``'007'`` keep their exact
    text. ``multiline`` allows line breaks inside quoted fields, but then every
    file is read by a single task. Inference is one pass over the data (over a ``sampling_ratio``
    share of it, for very large exports); the read itself uses the resulting
    schema.
    """
    base = (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    inferred = (
        base.option("inferSchema", True).option("samplingRatio", sampling_ratio).csv(path).schema
    )
    pinned = T.StructType(
        [
            T.StructField(f.name, T.StringType(), True) if f.name in keep_as_text else f
            for f in inferred.fields
        ]
    )
    return base.schema(pinned).csv(path)


def read_headerless_csv(
    spark: SparkSession, path: str, schema: str | T.StructType, null_value: str = "?"
) -> DataFrame:
    """Headerless CSV with a fixed schema; fields are trimmed and ``null_value`` is null."""
    return (
        spark.read.schema(schema)
        .option("header", False)
        .option("nullValue", null_value)
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_labeled_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Stored training rows read by position: column 0 is the label, column 1 the vector."""
    stored = spark.read.parquet(path)
    first, second = stored.columns[0], stored.columns[1]
    return stored.select(stored[first].cast("double").alias("label"), stored[second].alias("features"))


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON lines; null fields are left out of each object."""
    df.write.mode(mode).json(path)


def write_parquet(df: DataFrame, path: str, mode: str = "error") -> bool:
    """Parquet (vector columns included); by default fails when ``path`` exists."""
    if not check_save_targets(df.sparkSession, [path], mode):
        return False
    df.write.mode(mode).parquet(path)
    return True


def collection_options(uri: str, database: str, collection: str) -> dict[str, str]:
    """Options of a MongoDB collection read."""
    return {"connection.uri": uri, "database": database, "collection": collection}


def read_document_collection(
    spark: SparkSession, uri: str, database: str, collection: str
) -> DataFrame:
    """A MongoDB collection as a nested table (needs the MongoDB Spark connector).

    The schema is inferred from sampled documents. Any DataFrame with the
    same nested schema, such as a Parquet export of the collection, can be
    used in its place by every downstream job.
    """
    options = collection_options(uri, database, collection)
    return spark.read.format("mongodb").options(**options).load()
