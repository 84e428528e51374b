from __future__ import annotations

import datetime as dt
import os

import pytest
from helpers import assert_same_rows, duck
from pyspark.sql import functions as F

from shoplens.plans import accounts, payment_sources, profiles

SCHEMA = """_id string, time timestamp, receivedTime timestamp, loginUserId string, deviceId string, platform string,
eventName string, eventVariable struct<commodity_no:string,video_id:string,keyword:string,source:string>"""


def _event(i, user, name="page_view", minute=0, device="d", platform=None, source=None, day=1):
    # Made-up events for the tests.
    time = None if minute is None else dt.datetime(2026, 11, 1) + dt.timedelta(minutes=minute)
    return str(i), time, dt.datetime(2026, 11, day, 12), user, device, platform, name, ("x", None, None, source)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (accounts.linked_accounts_job, accounts.LINKED_ACCOUNTS_SQL),
        (payment_sources.payment_sources, payment_sources.PAYMENT_SOURCES_SQL),
    ],
)
def test_equals_reference_sql(spark, folder, query, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(query(spark, folder), duck(folder), sql)


def test_accounts_are_linked_through_a_long_chain(spark):
    chain = [_event(i, f"u{i + step:03}", device=f"d{i}") for i in range(40) for step in (0, 1)]
    rows = [*chain, *chain[:5], _event(1, "u000 ", device="own"), _event(2, None, device="d1"), _event(3, "none", device=None)]
    got = {r.userCode: tuple(r)[1:] for r in accounts.linked_accounts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.pop("u000 ") == ("u000 ", 1, 1)
    assert got.pop("none") == ("none", 1, 0)
    assert len(got) == 41 and set(got.values()) == {("u000", 41, 40)}


def test_payment_takes_the_latest_click_before_it(spark):
    click, pay = "click_goodsDetails", "pay_success"
    rows = [
        _event(1, "a", pay, 0),
        _event(2, "a", click, 1, source="push"),
        _event(3, "a", click, 500, source="search"),
        _event(4, "a", click, 500, source="home"),
        _event(5, "a", pay, 500, source="own"),
        _event(6, "a", click, 501),
        _event(7, "a", pay, 2000),
        _event(8, "a", pay, 499),
        _event(9, "b", pay, 600),
        _event(10, "b", click, None, source="push"),
        _event(11, "b", pay, 600, day=2),
    ]
    got = payment_sources.payment_entries(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((int(r.paymentId), r.clickId, r.source) for r in got) == [
        (1, None, None), (5, "4", "home"), (7, "4", "home"), (8, "2", "push"), (9, None, None),
    ]


@pytest.mark.parametrize("early_first", [True, False])
def test_profiles_merged_load_by_load_equal_all_events_at_once(spark, workdir, early_first):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    events = spark.read.parquet(f"{folder}/custom_events.parquet")
    # Loads that share days and users.
    part = F.crc32(F.col("_id").cast("binary")) % 2 == 0
    loads = {"even": events.where(part), "odd": events.where(~part)}
    path = f"{workdir}/profiles"
    for name in sorted(loads, reverse=not early_first):
        assert profiles.merge_load(loads[name], name, path)
    assert not profiles.merge_load(loads["odd"], "odd", path)
    assert_same_rows(profiles.user_profiles(spark, path), duck(folder), profiles.USER_PROFILES_SQL)


def test_broken_merge_leaves_the_old_profiles(spark, workdir):
    path = f"{workdir}/profiles"
    first = spark.createDataFrame([_event(1, "a", platform="iOS"), _event(2, None)], SCHEMA)
    with pytest.raises(FileNotFoundError):
        profiles.user_profiles(spark, path)
    profiles.merge_load(first, "one", path)
    broken = first.withColumn("platform", F.raise_error(F.lit("disk lost")).cast("string"))
    with pytest.raises(Exception, match="disk lost"):
        profiles.merge_load(broken, "two", path)
    assert [(r.userCode, r.events, r.platform) for r in profiles.user_profiles(spark, path).collect()] == [("a", 1, "iOS")]
    later = spark.createDataFrame([_event(3, "a", "pay_success", day=2), _event(4, "b")], SCHEMA)
    assert profiles.merge_load(later, "two", path)
    got = sorted((r.userCode, r.activeDays, r.events, r.payments, r.platform) for r in profiles.user_profiles(spark, path).collect())
    assert got == [("a", 2, 2, 1, "iOS"), ("b", 1, 1, 0, None)]
