"""Summaries of a JSON-lines file of people (``name``, ``age``, sometimes ``city``).

The schema is inferred from the lines in one aggregation, then every line is
parsed with it; a field missing from a line is null and a line that is not
exactly one JSON object gives a row of nulls. Parsing the lines as a
column keeps the job a single scan that Catalyst can prune, whether the
lines come from a text file or from a table that already holds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.catalog import load_table
from shoplens.functions.json import is_json_object
from shoplens.operators.counting import group_count
from shoplens.session import checkpoint_dir, scratch_path
from shoplens.sources.files import write_json_lines

PEOPLE_TABLE = "people_lines"
PEOPLE_FIELDS = {"name": "string", "age": "bigint", "city": "string"}


def infer_fields(lines: DataFrame, line_col: str = "value") -> dict[str, str]:
    """Name and type of every field that the lines' JSON objects hold."""
    whole = F.when(is_json_object(F.col(line_col)), F.try_parse_json(F.col(line_col)))
    found = lines.agg(F.schema_of_variant_agg(whole)).first()[0] or ""
    if not found.startswith("OBJECT<"):
        return {}
    fields = T._parse_datatype_string("STRUCT" + found[len("OBJECT"):].replace("OBJECT<", "STRUCT<").replace("VOID", "STRING"))
    return {f.name: f.dataType.simpleString() for f in fields}


def parse_people(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """``name, age, city`` of every line, repeats kept, invalid lines as nulls."""
    found = infer_fields(lines, line_col)
    # Fields that no line holds are null columns of the usual type.
    schema = ", ".join(f"{name} {found.get(name, usual)}" for name, usual in PEOPLE_FIELDS.items())
    whole = F.when(is_json_object(F.col(line_col)), F.col(line_col))
    return lines.select(F.from_json(whole, schema).alias("p")).select("p.name", "p.age", "p.city")


def read_people(spark: SparkSession, path: str, infer_schema: bool = False) -> DataFrame:
    """Read a JSON-lines people file.

    By default the lines are parsed against the people schema; with
    ``infer_schema`` Spark samples the file and infers it instead.
    """
    if infer_schema:
        return spark.read.json(path).select("name", "age", "city")
    return parse_people(spark.read.text(path))


def distinct_names(people: DataFrame) -> DataFrame:
    """Every name once; the missing name counts as one value."""
    return people.select("name").distinct()


def age_plus_one(people: DataFrame) -> DataFrame:
    """``name, age_plus_one``; a missing age stays missing."""
    return people.select("name", (F.col("age") + F.lit(1)).alias("age_plus_one"))


def people_per_age(people: DataFrame) -> DataFrame:
    """``age, count``; a missing age (or an unparsable line) is one group."""
    return group_count(people, "age")


def write_counts_json(counts: DataFrame, path: str) -> DataFrame:
    """Write the counts as JSON lines, replacing earlier output, and read them back."""
    write_json_lines(counts, path, mode="overwrite")
    spark = counts.sparkSession
    return spark.read.schema("age bigint, count bigint").json(path)


def people_summary(people: DataFrame, out_path: str) -> dict[str, DataFrame]:
    """The people report: names, distinct names, age plus one and counts per age.

    The counts per age are written to ``out_path`` as JSON lines (a null age
    becomes an object without ``age``), replacing earlier output. The other
    lists are written beside it, as ``<out_path>-names`` and so on. The input is
    read and parsed once.
    """
    checkpoint_dir(people.sparkSession)
    people = people.select("name", "age").checkpoint()
    lists = {
        "names": people.select("name", "age"),
        "distinct_names": distinct_names(people),
        "age_plus_one": age_plus_one(people),
    }
    written = {}
    for name, rows in lists.items():
        path = f"{out_path.rstrip('/')}-{name.replace('_', '-')}"
        rows.write.mode("overwrite").parquet(path)
        written[name] = people.sparkSession.read.parquet(path)
    return written | {"age_counts": write_counts_json(people_per_age(people), out_path)}


# ---------------------------------------------------------------------------
# Queries over a folder of tables
# ---------------------------------------------------------------------------


def _people(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_people(load_table(spark, data_dir, PEOPLE_TABLE))


def people_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, age and city of every line of the people file."""
    return _people(spark, data_dir)


def people_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct names of the people file."""
    return distinct_names(_people(spark, data_dir))


def people_age_plus_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each name with its age plus one."""
    return age_plus_one(_people(spark, data_dir))


def people_age_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per age, written as JSON lines and read back."""
    return write_counts_json(people_per_age(_people(spark, data_dir)), scratch_path(spark, "ages"))


def people_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The people report; its counts per age are written as JSON lines."""
    return people_summary(_people(spark, data_dir), scratch_path(spark, "ages"))["age_counts"]


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# ---------------------------------------------------------------------------

PEOPLE_SQL = """
WITH parsed AS (
  SELECT CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT'
              THEN value::JSON END AS j
  FROM people_lines
)
SELECT j->>'name' AS name, TRY_CAST(j->>'age' AS BIGINT) AS age, j->>'city' AS city FROM parsed
"""

DISTINCT_NAMES_SQL = f"SELECT DISTINCT name FROM ({PEOPLE_SQL})"

AGE_PLUS_ONE_SQL = f"SELECT name, age + 1 AS age_plus_one FROM ({PEOPLE_SQL})"

AGE_COUNTS_SQL = f"SELECT age, count(*) AS count FROM ({PEOPLE_SQL}) GROUP BY age"
