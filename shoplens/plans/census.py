"""Census income records -> cleaned, labelled sparse feature vectors.

Input lines are headerless CSV with 15 fields. Fields are trimmed, ``?`` is
missing, an unparsable number is missing, missing trailing fields are null
and extra fields are ignored; empty lines give no row. Cleaning drops the
sampling weight (``fnlwgt``) and then every row with any missing field, and
turns the income text into a 0/1 label (0 only for ``<=50K`` exactly).

Features: slots 0..4 hold age, education-num, capital-gain, capital-loss and
hours-per-week; each of the eight categorical columns then owns a block of
one slot per distinct value (see ``shoplens.operators.vectors``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.catalog import load_table
from shoplens.operators.vectors import category_counts, category_vocabulary, encode_features
from shoplens.session import scratch_path
from shoplens.sources.files import read_headerless_csv, read_labeled_vectors, write_parquet
from shoplens.sources.paths import check_save_targets

CENSUS_TABLE = "census_lines"

# The 15 census fields in file order, as (name in the file, type).
FIELDS = [
    ("age", "int"),
    ("workclass", "string"),
    ("fnlwgt", "int"),
    ("education", "string"),
    ("education-num", "int"),
    ("marital-status", "string"),
    ("occupation", "string"),
    ("relationship", "string"),
    ("race", "string"),
    ("sex", "string"),
    ("capital-gain", "int"),
    ("capital-loss", "int"),
    ("hours-per-week", "int"),
    ("native-country", "string"),
    ("label", "string"),
]
FILE_SCHEMA = ", ".join(f"`{n}` {t}" for n, t in FIELDS)
NUMERIC = ["age", "education-num", "capital-gain", "capital-loss", "hours-per-week"]
CATEGORICAL = [
    "workclass",
    "education",
    "marital-status",
    "occupation",
    "relationship",
    "race",
    "sex",
    "native-country",
]
NEGATIVE_LABEL = "<=50K"
CSV_OPTIONS = {
    "nullValue": "?",
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "mode": "PERMISSIVE",
}


def column_name(field: str) -> str:
    """Column name used in tables: hyphens become underscores."""
    return field.replace("-", "_")


def _columns_renamed(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f"`{n}`").alias(column_name(n)) for n, _ in FIELDS])


def parse_census_lines(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """The 15 typed fields of every non-empty line, parsed as the CSV reader does, after the ``keep`` columns."""
    non_empty = lines.where(F.trim(F.col(line_col)) != F.lit(""))
    parsed = non_empty.select(*keep, F.from_csv(F.col(line_col), FILE_SCHEMA, CSV_OPTIONS).alias("r"))
    return parsed.select(*keep, *[F.col(f"r.`{n}`").alias(column_name(n)) for n, _ in FIELDS])


def read_census_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless census CSV file with the fixed schema."""
    return _columns_renamed(read_headerless_csv(spark, path, FILE_SCHEMA, "?"))


def clean_labeled(census: DataFrame) -> DataFrame:
    """Drop ``fnlwgt``, then rows with any null; add ``indexed_label`` (0 or 1)."""
    kept = census.drop("fnlwgt").na.drop("any")
    label = F.when(F.col("label") == F.lit(NEGATIVE_LABEL), F.lit(0)).otherwise(F.lit(1))
    return kept.withColumn("indexed_label", label).drop("label")


_NUM = [column_name(c) for c in NUMERIC]
_CAT = [column_name(c) for c in CATEGORICAL]


def categorical_counts(clean: DataFrame) -> DataFrame:
    """``column, value, count`` over the cleaned rows (hyphenated column names)."""
    return category_counts(clean, _CAT, CATEGORICAL)


def vocabulary(clean: DataFrame) -> DataFrame:
    """``column, value, slot`` over the cleaned rows (a projection over a checkpoint)."""
    return category_vocabulary(clean, _CAT, len(NUMERIC), CATEGORICAL)


def feature_vectors(clean: DataFrame, vocab: DataFrame, hot: str = "one", keep: Sequence[str] = ()) -> DataFrame:
    """``label, features`` for every cleaned row, after the ``keep`` columns."""
    labelled = clean.withColumn("label", F.col("indexed_label").cast("double"))
    return encode_features(labelled, _NUM, _CAT, vocab, CATEGORICAL, "label", hot, keep)


@dataclass
class CensusFeatures:
    vectors: DataFrame
    vocabulary: DataFrame


def census_features(census: DataFrame, hot: str = "one") -> CensusFeatures:
    """Clean, build the vocabulary and encode every kept row."""
    clean = clean_labeled(census)
    vocab = vocabulary(clean)
    return CensusFeatures(feature_vectors(clean, vocab, hot), vocab)


def prepare_features_job(census: DataFrame, out_path: str, vocab_path: str, mode: str = "error") -> CensusFeatures:
    """Encode census rows and write the vectors and the vocabulary as Parquet.

    ``mode='error'`` (the default) refuses to write over an existing path, and
    writes nothing if either path exists; with ``'ignore'`` both are kept then.
    """
    spark = census.sparkSession
    if check_save_targets(spark, [out_path, vocab_path], mode):
        features = census_features(census)
        write_parquet(features.vectors, out_path, mode)
        write_parquet(features.vocabulary, vocab_path, mode)
    return CensusFeatures(spark.read.parquet(out_path), spark.read.parquet(vocab_path))


# ---------------------------------------------------------------------------
# Queries over a folder of tables
# ---------------------------------------------------------------------------


def file_lines(spark: SparkSession, data_dir: str, file: str = "data") -> DataFrame:
    """``line`` of the training file (``data``) or the ``test`` file."""
    lines = load_table(spark, data_dir, CENSUS_TABLE)
    return lines.where(F.col("file") == F.lit(file)).select("line")


def census_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed fields of every non-empty line of the training file."""
    return parse_census_lines(file_lines(spark, data_dir))


def census_clean_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete training rows without the sampling weight, with a 0/1 label."""
    return clean_labeled(census_parse(spark, data_dir))


def census_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every categorical value after cleaning."""
    return categorical_counts(census_clean_labeled(spark, data_dir))


def census_category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The global slot of every categorical value."""
    return vocabulary(census_clean_labeled(spark, data_dir))


def census_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled sparse vectors: raw numerics plus one-hot categorical slots."""
    return census_features(census_parse(spark, data_dir)).vectors


def census_feature_vectors_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the feature vectors, with each categorical slot holding 5 + its column position."""
    return census_features(census_parse(spark, data_dir), hot="position").vectors


def census_test_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the test file with the vocabulary learned from the training file."""
    vocab = vocabulary(census_clean_labeled(spark, data_dir))
    test = clean_labeled(parse_census_lines(file_lines(spark, data_dir, "test")))
    return feature_vectors(test, vocab)


def census_row_cap(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """A quick-trial sample: at most ``n`` parsed rows."""
    return census_parse(spark, data_dir).limit(n).select("age", "workclass", "label")


def census_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training vectors and vocabulary as Parquet and read the vectors back."""
    out = scratch_path(spark, "census-vectors")
    vocab = scratch_path(spark, "census-vocabulary")
    return prepare_features_job(census_parse(spark, data_dir), out, vocab).vectors


def stored_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Vectors written by the feature job, read back by position."""
    return read_labeled_vectors(spark, path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# ---------------------------------------------------------------------------


def _field_sql(i: int, name: str, kind: str) -> str:
    raw = f"nullif(regexp_replace(f[{i + 1}], '^\\s+|\\s+$', '', 'g'), '?')"
    alias = column_name(name)
    if kind == "int":
        return (
            f"CASE WHEN regexp_full_match({raw}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({raw} AS INTEGER) END AS {alias}"
        )
    return f"nullif({raw}, '') AS {alias}"


PARSE_SQL = (
    "SELECT "
    + ",\n       ".join(_field_sql(i, n, t) for i, (n, t) in enumerate(FIELDS))
    + "\nFROM (SELECT string_split(line, ',') AS f FROM census_lines"
    + "\n      WHERE file = 'data' AND trim(line) <> '')"
)

_KEPT = " AND ".join(f"{column_name(n)} IS NOT NULL" for n, _ in FIELDS if n != "fnlwgt")

CLEAN_SQL = (
    "SELECT "
    + ", ".join(column_name(n) for n, _ in FIELDS if n not in ("fnlwgt", "label"))
    + f", CASE WHEN label = '{NEGATIVE_LABEL}' THEN 0 ELSE 1 END AS indexed_label"
    + f"\nFROM ({PARSE_SQL})\nWHERE {_KEPT}"
)

_UNPIVOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS \"column\", {i} AS pos, {column_name(n)} AS value FROM ({CLEAN_SQL})"
    for i, n in enumerate(CATEGORICAL)
)

CATEGORY_COUNTS_SQL = f"""
SELECT "column", value, count(*) AS count FROM ({_UNPIVOT_SQL}) GROUP BY "column", value
"""

VOCABULARY_SQL = f"""
SELECT "column", value,
       CAST(row_number() OVER (ORDER BY pos, value) + {len(NUMERIC) - 1} AS INTEGER) AS slot
FROM (SELECT DISTINCT "column", pos, value FROM ({_UNPIVOT_SQL}))
"""

