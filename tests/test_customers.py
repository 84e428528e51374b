from __future__ import annotations

import datetime as dt
import os

import pytest
from helpers import assert_same_rows, duck

from shoplens.plans import customers

SCHEMA = """_id string, time timestamp, receivedTime timestamp, loginUserId string, eventName string,
eventVariable struct<commodity_no:string,video_id:string,keyword:string,source:string>"""


def _event(i, user, name, item, second, day=1):
    # Made-up events for the tests.
    time = None if second is None else dt.datetime(2026, 11, 1, 0, 0, second)
    return str(i), time, dt.datetime(2026, 11, day, 12), user, name, (item, None, None, None)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (customers.user_retention, customers.USER_RETENTION_SQL),
        (customers.item_purchase_funnel, customers.PURCHASE_FUNNEL_SQL),
        (customers.events_without_resends, customers.EVENTS_WITHOUT_RESENDS_SQL),
    ],
)
def test_equals_reference_sql(spark, query, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    assert_same_rows(query(spark, folder), duck(folder), sql)


def test_funnel_follows_the_order_of_events(spark):
    rows = [
        _event(1, "a", "add_to_cart", "x", 1),  # before the first view
        _event(2, "a", "click_goodsDetails", "x", 2),
        _event(3, "a", "pay_success", "x", 3),  # before a cart event that counts
        _event(4, "a", "add_to_cart", "x", 4),
        _event(5, "b", "click_goodsDetails", "x", 5),
        _event(6, "b", "add_to_cart", "x", 5),
        _event(7, "b", "pay_success", "x", 5),
        _event(8, "b", "pay_success", "x", 5),
        _event(9, "c", "click_goodsDetails", "y", None),
        _event(10, None, "click_goodsDetails", "y", 1),
        _event(11, "c", "click_goodsDetails", "z", 1),
    ]
    got = customers.purchase_funnel(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [("x", 2, 2, 1), ("z", 1, 0, 0)]


def test_retention_counts_users_once_a_day(spark):
    days = [("a", 1), ("a", 1), ("a", 3), ("b", 1), ("c", 2), (None, 1)]
    rows = [_event(i, user, "page_view", None, 0, day) for i, (user, day) in enumerate(days)]
    got = customers.retention(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.first_day.day, r.days_after, r.users, r.newcomers) for r in got) == [
        (1, 0, 2, 2),
        (1, 2, 1, 2),
        (2, 0, 1, 1),
    ]


def test_resends_keep_the_first_arrival_and_events_without_a_time(spark):
    rows = [
        _event(2, "a", "page_view", None, 1, day=2),
        _event(3, "a", "page_view", None, 1, day=1),
        _event(1, "a", "page_view", None, 1, day=2),
        _event(4, "a", "page_view", None, None),
        _event(5, "a", "page_view", None, None),
        _event(6, None, "page_view", None, 1),
        _event(7, None, "page_view", None, 1),
    ]
    got = customers.without_resends(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r._id, r.copies) for r in got) == [("3", 3), ("4", 1), ("5", 1), ("6", 2)]
