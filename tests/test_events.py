from __future__ import annotations

import datetime as dt
import os

import pytest
from helpers import assert_same_rows, duck
from pyspark.sql import types as T

from shoplens.plans import events as ev

PAYLOAD = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("commodity_no", "video_id", "keyword", "source")]
)
SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("loginUserId", T.StringType()),
        T.StructField("eventName", T.StringType()),
        T.StructField("eventVariable", PAYLOAD),
    ]
)


def _event(i, user, name, item=None, payload=True):
    var = (item, None, None, None) if payload else None
    return (f"{i:024x}", dt.datetime(2026, 11, 1, 0, 0, i % 60), user, name, var)


@pytest.fixture()
def odd_events(spark):
    # Made-up events for the test: padded codes, a missing user, case variants.
    rows = [
        _event(1, "42", "click_goodsDetails", "1001"),
        _event(2, " 42", "click_goodsDetails", " 1001"),
        _event(3, None, "ugc_video"),
        _event(4, None, "ugc_video "),
        _event(5, "9", "Click_goodsDetails", "1002"),
        _event(6, "10", "click_goodsDetails", None),
        _event(7, "10", "click_goodsDetails", payload=False),
        _event(8, "10", "click_goodsDetails", ""),
        _event(9, "42", "ugc_video"),
        _event(10, "42", "page_view"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_counts_keep_codes_exact(odd_events):
    got = {r.loginUserId: r["count"] for r in ev.events_per_user(odd_events).collect()}
    assert got == {"42": 3, " 42": 1, None: 2, "9": 1, "10": 3}
    names = {r.eventName: r["count"] for r in ev.events_per_name(odd_events).collect()}
    assert names["ugc_video"] == 2 and names["ugc_video "] == 1


def test_top_users_ties_and_null_first(odd_events):
    rows = ev.busiest_users(odd_events, 3).collect()
    assert [(r["rank"], r.loginUserId, r["count"]) for r in rows] == [
        (1, "10", 3),
        (2, "42", 3),
        (3, None, 2),
    ]


def test_active_user_count_counts_null_group(odd_events):
    row = ev.active_user_count(odd_events, 2).collect()[0]
    assert (row.n, row.active) == (2, 3)
    empty = ev.active_user_count(odd_events, 100).collect()[0]
    assert empty.active == 0


def test_rarest_first_ranks_every_name(odd_events):
    rows = ev.event_counts_ascending(odd_events).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert rows[0].eventName == "Click_goodsDetails"
    assert [r.c for r in rows] == sorted(r.c for r in rows)


def test_clicks_keep_empty_and_missing_items(odd_events):
    rows = {r._id[-1]: r.itemCode for r in ev.extract_clicks(odd_events).collect()}
    assert rows == {"1": "1001", "2": " 1001", "6": None, "7": None, "8": ""}


def test_report_sections(odd_events):
    rows = ev.event_report(odd_events, k=2, min_events=3).collect()
    by = {(r.section, r["rank"]): (r.key, r["count"]) for r in rows}
    assert by[("top_users", 1)] == ("10", 3)
    assert by[("active_users", 1)] == (None, 2)
    assert by[("top_event_names", 1)] == ("click_goodsDetails", 5)


def test_report_reads_the_events_once(spark, small_dir):
    report = ev.report(spark, small_dir)
    report.collect()
    final = report._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("FileScan parquet") == 1


def test_popular_items_and_daily_volume(odd_events):
    items = [(r["rank"], r.itemCode, r.clicks, r.users) for r in ev.top_clicked_items(odd_events, 3).collect()]
    assert sorted(items) == [(1, "", 1, 1), (2, " 1001", 1, 1), (3, "1001", 1, 1)]
    days = ev.daily_event_volume(odd_events.withColumn("receivedTime", odd_events.time)).collect()
    assert [(str(r.day), r.events, r.users) for r in days] == [("2026-11-01", 10, 4)]


def test_approx_distinct_is_zero_without_users(odd_events):
    got = {r.eventName: r.users for r in ev.approx_distinct_users_per_event(odd_events).collect()}
    assert got["ugc_video "] == 0 and got["ugc_video"] == 1


CASES = [
    (ev.ugc_video_events, ev.VIDEO_EVENTS_SQL),
    (ev.user_event_counts, ev.EVENTS_PER_USER_SQL),
    (ev.top_users, ev.BUSIEST_USERS_SQL),
    (ev.active_users, ev.ACTIVE_USER_COUNT_SQL),
    (ev.users_with_ten_events, ev.USERS_WITH_MIN_EVENTS_SQL),
    (ev.event_name_counts, ev.EVENTS_PER_NAME_SQL),
    (ev.top_names, ev.TOP_EVENT_NAMES_SQL),
    (ev.names_rarest_first, ev.EVENT_COUNTS_ASCENDING_SQL),
    (ev.user_codes, ev.DISTINCT_USER_CODES_SQL),
    (ev.clicks, ev.CLICKS_SQL),
    (ev.report, ev.EVENT_REPORT_SQL),
    (ev.most_clicked_items, ev.TOP_CLICKED_ITEMS_SQL),
    (ev.events_per_day, ev.DAILY_EVENT_VOLUME_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_queries_match_sql(spark, data_root, scale, query, sql):
    data_dir = os.path.join(data_root, scale)
    assert_same_rows(query(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_approx_distinct_within_bounds(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    got = {r.eventName: r.users for r in ev.signed_in_users_per_event(spark, data_dir).collect()}
    exact = dict(
        duck(data_dir)
        .execute(
            "SELECT eventName, count(DISTINCT loginUserId) FROM custom_events GROUP BY eventName"
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    for name, n in exact.items():
        bound = 0.05 * n if n >= 1000 else 50
        assert abs(got[name] - n) <= bound
        if n == 0:
            assert got[name] == 0


def test_counts_plan_prunes_columns(spark, small_dir, capsys):
    ev.user_event_counts(spark, small_dir).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<loginUserId:string>" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
