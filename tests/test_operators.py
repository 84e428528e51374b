from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from shoplens.operators.counting import table_sizes
from shoplens.operators.ranking import rank_in_order, top_k
from shoplens.operators.splitting import hash_split


@pytest.mark.parametrize("partitions", [None, 1, 3, 8])
def test_rank_in_order_is_dense_and_ordered(spark, partitions):
    codes = ["10", "9", "a", "B", "", " 1", "é", "100", "1", "zz"]
    df = spark.createDataFrame([(c,) for c in codes], "code string").repartition(5)
    rows = rank_in_order(df, ["code"], "id", start=0, partitions=partitions).collect()
    got = sorted((r.id, r.code) for r in rows)
    assert [i for i, _ in got] == list(range(len(codes)))
    # Code-point order: '' < ' 1' < '1' < '10' < '100' < '9' < 'B' < 'a' < 'zz' < 'é'
    assert [c for _, c in got] == sorted(codes)


def test_rank_in_order_survives_repartitioning(spark):
    df = spark.range(0, 2000).select((F.col("id") * 7919 % 2003).alias("k"))
    a = {r.k: r["rank"] for r in rank_in_order(df.repartition(7), ["k"], partitions=4).collect()}
    b = {r.k: r["rank"] for r in rank_in_order(df.repartition(2), ["k"], partitions=9).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, 2001))


def test_top_k_cuts_after_tie_break(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 1), (None, 3)], "k string, n long")
    rows = top_k(df, [F.desc("n"), F.asc_nulls_first("k")], 3).orderBy("rank").collect()
    assert [(r["rank"], r.k) for r in rows] == [(1, None), (2, "a"), (3, "b")]


def test_hash_split_is_stable_and_exhaustive(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 97).cast("int").alias("u"), F.floor(F.col("id") / 97).cast("int").alias("i")
    )
    one = {(r.u, r.i): r.side for r in hash_split(df.repartition(3), ["u", "i"]).collect()}
    two = {(r.u, r.i): r.side for r in hash_split(df.repartition(11), ["u", "i"]).collect()}
    assert one == two and len(one) == 5000
    share = sum(s == "training" for s in one.values()) / len(one)
    assert 0.77 <= share <= 0.83


def test_table_sizes_one_row(spark):
    a = spark.range(3)
    b = spark.range(0)
    row = table_sizes(a=a, b=b).collect()
    assert [tuple(r) for r in row] == [(3, 0)]


def test_sql_over_tables_binds_names(spark):
    from shoplens.sources.sql import register_views, sql_over_tables

    a = spark.createDataFrame([(1, "x"), (2, "y")], "id int, v string")
    b = spark.createDataFrame([(2, 5)], "id int, n int")
    rows = sql_over_tables(spark, "SELECT v, n FROM a JOIN b USING (id) WHERE v RLIKE '^[a-z]{1}$'", a=a, b=b)
    assert [tuple(r) for r in rows.collect()] == [("y", 5)]
    assert not spark.catalog.tableExists("a")
    with pytest.raises(AnalysisException):
        sql_over_tables(spark, "SELECT missing FROM a", a=a)
    assert not spark.catalog.tableExists("a")
    register_views(shoplens_test_view=a)
    with pytest.raises(Exception):
        register_views(shoplens_test_view=b)
    spark.catalog.dropTempView("shoplens_test_view")


def test_assemble_dense(spark):
    from shoplens.operators.vectors import assemble_dense

    df = spark.createDataFrame([(1, 0.0, 2, 3.5)], "id int, y double, a int, b double")
    row = assemble_dense(df, "y", ["a", "b"], keep=["id"]).collect()[0]
    assert row.id == 1 and row.label == 0.0 and list(row.features.toArray()) == [2.0, 3.5]


def test_random_split_option(spark):
    from shoplens.plans.recommender import split_ratings

    df = spark.range(0, 1000).selectExpr("cast(id as int) as userId", "cast(id % 7 as int) as itemId")
    training, test = split_ratings(df, method="random")
    assert training.count() + test.count() == 1000
    assert training.join(test, ["userId", "itemId"]).count() == 0


def _plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_click_and_census_plans_stay_in_the_jvm(spark, small_dir, capsys):
    from shoplens.plans import census as ce
    from shoplens.plans import events as ev

    clicks = _plan(ev.clicks(spark, small_dir), capsys)
    assert "EqualTo(eventName,click_goodsDetails)" in clicks
    assert "ReadSchema: struct<_id:string,time:timestamp,loginUserId:string,eventName:string,eventVariable:struct<commodity_no:string>>" in clicks
    vectors = _plan(ce.census_feature_vectors(spark, small_dir), capsys)
    assert "BroadcastHashJoin" in vectors and "EqualTo(file,data)" in vectors
    for plan in (clicks, vectors):
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_checkpoint_folder_comes_from_the_session(spark):
    from shoplens.session import checkpoint_dir, scratch_path

    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    folder = checkpoint_dir(spark)
    assert configured and configured.rstrip("/").split("/")[-1] in folder
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(folder.rstrip("/"))


def test_encode_features_with_an_empty_block(spark):
    from shoplens.operators.vectors import encode_features

    rows = spark.createDataFrame([(1.0, 3, "a", "x"), (0.0, 4, "b", "y")], "y double, n int, c1 string, c2 string")
    vocab = spark.createDataFrame([("c1", "a", 1), ("c1", "b", 2)], "column string, value string, slot int")
    got = sorted((r.label, list(r.features.toArray())) for r in encode_features(rows, ["n"], ["c1", "c2"], vocab, label_col="y").collect())
    assert got == [(0.0, [4.0, 0.0, 1.0]), (1.0, [3.0, 1.0, 0.0])]
