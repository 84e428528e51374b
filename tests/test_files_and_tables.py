"""Ratings lines, people JSON lines and census records: odd rows and file round trips."""

from __future__ import annotations

import json
import os

import pytest
from helpers import assert_same_rows, duck
from pyspark.ml.linalg import Vectors
from pyspark.sql.utils import AnalysisException

from shoplens.plans import census as ce
from shoplens.plans import people as pp
from shoplens.sources import files

# Made-up rating lines covering each way a line can be malformed.
RATING_LINES = [
    "1::10::4::1700000000",
    "1::10::4::1700000000",
    " 2 :: 20 :: 3.5 :: 1700000001 ",
    "3::30::5::1700000002::",
    "3::31::0.5::1700000003::::",
    "4::40::4",
    "5::50::4::1700000004::extra",
    "u6::60::3::1700000005",
    "7::70::n/a::1700000006",
    "",
    "8,80,4,1700000007",
    "9::90::4::99999999999999999999",
    "2147483648::1::1::1",
]


@pytest.fixture()
def rating_lines(spark):
    return spark.createDataFrame([(x,) for x in RATING_LINES], "value string")


# Made-up people lines: escaped and plain names, missing ages, broken JSON.
PEOPLE_LINES = [
    '{"name": "Ana", "age": 30}',
    '{"name": "Ana", "age": 30, "city": "Lisboa"}',
    '{"name": "J\\u00f6rg", "age": null}',
    '{"name": "Jörg"}',
    "{}",
    '{"age": 41}',
    '{"name": "Bo", "age": ',
    '[{"name": "Arr"}]',
]


def test_people_parse_and_summaries(spark, workdir):
    lines = spark.createDataFrame([(x,) for x in PEOPLE_LINES], "value string")
    people = pp.parse_people(lines)
    rows = [tuple(r) for r in people.collect()]
    assert rows[2] == ("Jörg", None, None)
    assert rows[6] == (None, None, None) and rows[7] == (None, None, None)
    names = {r.name for r in pp.distinct_names(people).collect()}
    assert names == {"Ana", "Jörg", None}
    plus = [r.age_plus_one for r in pp.age_plus_one(people).collect()]
    assert plus[:2] == [31, 31] and plus[2] is None
    out = os.path.join(workdir, "ages")
    counts = {r.age: r["count"] for r in pp.write_counts_json(pp.people_per_age(people), out).collect()}
    assert counts == {30: 2, 41: 1, None: 5}
    written = []
    for name in sorted(os.listdir(out)):
        if name.endswith(".json"):
            with open(os.path.join(out, name), encoding="utf-8") as fh:
                written += [json.loads(x) for x in fh if x.strip()]
    assert {"count": 5} in written
    pp.write_counts_json(pp.people_per_age(people), out)
    assert pp.write_counts_json(pp.people_per_age(people), out).count() == 3


def test_people_file_inferred_schema_agrees(spark, workdir):
    path = os.path.join(workdir, "people")
    lines = spark.createDataFrame([(x,) for x in PEOPLE_LINES[:6]], "value string")
    lines.coalesce(1).write.text(path)
    a = sorted(map(str, pp.read_people(spark, path).collect()))
    b = sorted(map(str, pp.read_people(spark, path, infer_schema=True).collect()))
    assert a == b


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_people_queries_match_sql(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    con = duck(data_dir)
    assert_same_rows(pp.people_read(spark, data_dir), con, pp.PEOPLE_SQL)
    assert_same_rows(pp.people_distinct_names(spark, data_dir), con, pp.DISTINCT_NAMES_SQL)
    assert_same_rows(pp.people_age_plus_one(spark, data_dir), con, pp.AGE_PLUS_ONE_SQL)
    assert_same_rows(pp.people_summary_job(spark, data_dir), con, pp.AGE_COUNTS_SQL)


# Made-up census lines: padding, '?', bad numbers, short and long lines, label variants.
CENSUS_LINES = [
    "39, State-gov, 77516, Bachelors, 13, Never-married, Adm-clerical, Not-in-family, White, Male, 2174, 0, 40, United-States, <=50K",
    "50, Self-emp, ?, Bachelors, 13, Married, Exec, Husband, White, Male, 0, 0, 13, United-States, >50K",
    "38, Private, 215646, HS-grad, 9, Divorced, ?, Not-in-family, White, Male, 0, 0, 40, United-States, <=50K",
    "53, Private, 234721, 11th, 7, Married, Handlers, Husband, Black, Male, 0, 0, 4O, United-States, <=50K",
    "28, Private, 338409, Bachelors, 13, Married, Prof, Wife, Black, Female, 0, 0, 40, Cuba, <=50K.",
    "  37 ,Private,284582,Masters,14,Married,Exec,Wife,White,Female,0,0,40,United-States,<=50k",
    "",
    "31, Private, 45781, Masters, 14, Never-married, Prof, Not-in-family, White, Female, 14084, 0, 50, United-States",
    "42, Private, 159449, Bachelors, 13, Married, Exec, Husband, White, Male, 5178, 0, 40, United-States, >50K, extra",
]


@pytest.fixture()
def census_rows(spark):
    lines = spark.createDataFrame([(x,) for x in CENSUS_LINES], "line string")
    return ce.parse_census_lines(lines)


def test_census_cleaning(census_rows):
    assert census_rows.count() == 8
    clean = {(r.age, r.indexed_label) for r in ce.clean_labeled(census_rows).collect()}
    assert clean == {(39, 0), (50, 1), (28, 1), (37, 1), (42, 1)}


def _brute_force(rows, vocab, hot):
    slots = {(c, v): s for c, v, s in vocab}
    width = 5 + len(vocab)
    out = []
    for r in rows:
        values = [0.0] * width
        for i, c in enumerate(ce.NUMERIC):
            values[i] = float(r[ce.column_name(c)])
        for i, c in enumerate(ce.CATEGORICAL):
            slot = slots.get((c, r[ce.column_name(c)]))
            if slot is not None:
                values[slot] = 1.0 if hot == "one" else float(5 + i)
        out.append((float(r.indexed_label), Vectors.dense(values)))
    return sorted(out, key=lambda t: (t[0], tuple(t[1])))


@pytest.mark.parametrize("hot", ["one", "position"])
def test_feature_vectors_match_brute_force(census_rows, hot):
    clean = ce.clean_labeled(census_rows)
    features = ce.census_features(census_rows, hot)
    vocab = [tuple(r) for r in features.vocabulary.collect()]
    assert sorted(s for _, _, s in vocab) == list(range(5, 5 + len(vocab)))
    edu = sorted((v, s) for c, v, s in vocab if c == "education")
    assert [v for v, _ in edu] == sorted(v for v, _ in edu)
    got = sorted(
        ((r.label, Vectors.dense(r.features.toArray())) for r in features.vectors.collect()),
        key=lambda t: (t[0], tuple(t[1])),
    )
    assert got == _brute_force(clean.collect(), vocab, hot)


def test_unseen_category_sets_no_slot(spark, census_rows):
    vocab = ce.vocabulary(ce.clean_labeled(census_rows))
    unseen = CENSUS_LINES[0].replace("State-gov", "Never-seen")
    lines = spark.createDataFrame([(unseen,)], "line string")
    row = ce.feature_vectors(ce.clean_labeled(ce.parse_census_lines(lines)), vocab).collect()[0]
    assert row.features.size == 5 + vocab.count()
    assert row.features.toArray()[5:].sum() == 7.0


def test_feature_job_refuses_existing_path(spark, census_rows, workdir):
    out, voc = os.path.join(workdir, "vec"), os.path.join(workdir, "voc")
    written = ce.prepare_features_job(census_rows, out, voc)
    assert written.vectors.count() == 5
    assert files.read_labeled_vectors(spark, out).columns == ["label", "features"]
    with pytest.raises((FileExistsError, AnalysisException)):
        ce.prepare_features_job(census_rows, out, voc)
    unwritten = out + "-new"
    with pytest.raises(FileExistsError):
        ce.prepare_features_job(census_rows, unwritten, voc)
    assert not os.path.exists(unwritten)


def test_census_file_reader_agrees(spark, workdir, census_rows):
    path = os.path.join(workdir, "census.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(CENSUS_LINES) + "\n")
    from_file = sorted(map(str, ce.read_census_file(spark, path).collect()))
    assert from_file == sorted(map(str, census_rows.collect()))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_census_queries_match_sql(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    con = duck(data_dir)
    assert_same_rows(ce.census_parse(spark, data_dir), con, ce.PARSE_SQL)
    assert_same_rows(ce.census_clean_labeled(spark, data_dir), con, ce.CLEAN_SQL)
    assert_same_rows(ce.census_category_counts(spark, data_dir), con, ce.CATEGORY_COUNTS_SQL)
    assert_same_rows(ce.census_category_vocabulary(spark, data_dir), con, ce.VOCABULARY_SQL)


def test_census_test_vectors_have_training_width(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    width = 5 + ce.census_category_vocabulary(spark, data_dir).count()
    rows = ce.census_test_vectors(spark, data_dir).collect()
    assert rows and all(r.features.size == width for r in rows)
    assert all(r.features.toArray()[5:].sum() <= 8 for r in rows)


def test_encoding_without_broadcast_gives_the_same_vectors(census_rows, monkeypatch, capsys):
    from shoplens.operators import vectors

    broadcast = ce.census_features(census_rows)
    expected = sorted((r.label, tuple(r.features.toArray())) for r in broadcast.vectors.collect())
    monkeypatch.setattr(vectors, "BROADCAST_LIMIT_BYTES", 0)
    spark = census_rows.sparkSession
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = ce.feature_vectors(ce.clean_labeled(census_rows), broadcast.vocabulary)
        shuffled.explain()
        plan = capsys.readouterr().out
        got = sorted((r.label, tuple(r.features.toArray())) for r in shuffled.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in plan
    assert got == expected


def test_only_large_vocabulary_columns_are_joined_by_shuffle(spark, monkeypatch, capsys):
    from shoplens.operators import vectors

    rows = [(1.0, i, f"code-{i}", "ab"[i % 2]) for i in range(100)]
    df = spark.createDataFrame(rows, "label double, n int, code string, side string")
    vocabulary = vectors.category_vocabulary(df, ["code", "side"], 1)
    monkeypatch.setattr(vectors, "BROADCAST_LIMIT_BYTES", 100)
    assert vectors.vocabulary_blocks(vocabulary, ["code", "side"]).broadcast == {"side"}
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        encoded = vectors.encode_features(df, ["n"], ["code", "side"], vocabulary)
        encoded.explain()
        plan = capsys.readouterr().out
        assert plan.count("BroadcastHashJoin") == 1 and plan.count("SortMergeJoin") == 1
        assert all(r.features.size == 103 and r.features.toArray()[1:].sum() == 2 for r in encoded.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("hot", ["one", "position"])
def test_census_vectors_match_sql_on_tables(spark, data_root, scale, hot):
    from collections import Counter

    data_dir = os.path.join(data_root, scale)
    con = duck(data_dir)
    slots = {(c, v): s for c, v, s in con.execute(ce.VOCABULARY_SQL).fetchall()}
    width = 5 + len(slots)
    clean = con.execute(ce.CLEAN_SQL).fetchdf()
    expected = Counter()
    for row in clean.itertuples(index=False):
        values = [0.0] * width
        for i, name in enumerate(ce.NUMERIC):
            values[i] = float(getattr(row, ce.column_name(name)))
        for i, name in enumerate(ce.CATEGORICAL):
            values[slots[(name, getattr(row, ce.column_name(name)))]] = 1.0 if hot == "one" else 5.0 + i
        expected[(float(row.indexed_label), tuple(values))] += 1
    query = ce.census_feature_vectors if hot == "one" else ce.census_feature_vectors_position
    got = Counter((r.label, tuple(r.features.toArray())) for r in query(spark, data_dir).collect())
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_census_test_vectors_match_sql_on_tables(spark, data_root, scale):
    from collections import Counter

    data_dir = os.path.join(data_root, scale)
    con = duck(data_dir)
    slots = {(c, v): s for c, v, s in con.execute(ce.VOCABULARY_SQL).fetchall()}
    width = 5 + len(slots)
    test_clean = ce.CLEAN_SQL.replace("WHERE file = 'data'", "WHERE file = 'test'")
    expected = Counter()
    for row in con.execute(test_clean).fetchdf().itertuples(index=False):
        values = [0.0] * width
        for i, name in enumerate(ce.NUMERIC):
            values[i] = float(getattr(row, ce.column_name(name)))
        for name in ce.CATEGORICAL:
            slot = slots.get((name, getattr(row, ce.column_name(name))))
            if slot is not None:
                values[slot] = 1.0
        expected[(float(row.indexed_label), tuple(values))] += 1
    got = Counter((r.label, tuple(r.features.toArray())) for r in ce.census_test_vectors(spark, data_dir).collect())
    assert got == expected


def test_json_lines_reader_infers_or_takes_a_schema(spark, workdir):
    path = os.path.join(workdir, "people.jsonl")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('{"name": "Ana", "age": 30}\n{"name": "Bo", "city": "Porto"}\n')
    inferred = files.read_json_lines(spark, path)
    assert sorted(inferred.columns) == ["age", "city", "name"]
    declared = files.read_json_lines(spark, path, "name string, age bigint")
    assert sorted(tuple(r) for r in declared.collect()) == [("Ana", 30), ("Bo", None)]


def test_people_lines_must_be_whole_json_objects(spark, workdir):
    # Made-up lines: trailing text, single quotes, a raw tab inside a string and a valid object.
    lines = ['{"name": "A", "age": 3} tail', "{'name': 'B'}", '{"name": "C\tD"}', '{"name": "E", "age": 5}']
    people = pp.parse_people(spark.createDataFrame([(x,) for x in lines], "value string"))
    assert [r.name for r in people.collect()] == [None, None, None, "E"]
    written = pp.people_summary(people, f"{workdir}/ages")
    assert sorted(r.age_plus_one or 0 for r in written["age_plus_one"].collect()) == [0, 0, 0, 6]
    assert written["distinct_names"].count() == 2 and written["names"].count() == 4
