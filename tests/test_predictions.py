from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.plans import live_recommendations as live
from shoplens.plans import purchases, recommender
from shoplens.streaming import trending

EVENTS = "_id string, receivedTime timestamp, loginUserId string, eventName string"


def test_live_lists_equal_factors_solved_user_by_user(spark, workdir):
    events = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "custom_events.parquet"))
    path = f"{workdir}/recommender"
    recommender.click_training_job(events, path)
    saved = recommender.load_recommender(spark, path)
    codes = {r.itemId: r.itemCode for r in saved.items.collect()}
    factors = {codes[r.id]: np.array(r.features, dtype=float) for r in saved.model.itemFactors.collect()}
    names = sorted(factors)
    # Made-up clicks, also on an item that the recommender does not know.
    clicked = {"new": {names[3]: 2, names[5]: 1}, "busy": {name: 1 + i % 4 for i, name in enumerate(names[:-4])}, "lost": {"?": 9}}
    clicked["new"]["?"] = 5
    rows = [(user, item, n) for user, items in clicked.items() for item, n in items.items()]
    got = live.live_recommendations(spark.createDataFrame(rows, "userCode string, itemCode string, clicks long"), path).collect()
    assert {r.userCode for r in got} == {"new", "busy"}
    for user in ("new", "busy"):
        own = {item: n for item, n in clicked[user].items() if item in factors}
        v = np.array([factors[item] for item in own])
        u = np.linalg.solve(v.T @ v + 0.01 * len(own) * np.eye(v.shape[1]), v.T @ np.array(list(own.values())))
        scores = {item: u @ factors[item] for item in names if item not in own}
        best = sorted(scores.values(), reverse=True)[:10]
        listed = sorted((r.position, r.itemCode, r.score) for r in got if r.userCode == user)
        assert [position for position, _, _ in listed] == list(range(1, len(best) + 1))
        assert [score for _, _, score in listed] == pytest.approx(best, rel=1e-3, abs=1e-5)
        assert [scores[item] for _, item, _ in listed] == pytest.approx(best, rel=1e-3, abs=1e-5)


def test_trending_items_equal_a_count_of_every_window(spark):
    rng = np.random.default_rng(3)
    rows = [(f"i{rng.integers(4)}", f"u{rng.integers(3)}", int(rng.integers(60)), int(rng.integers(1, 3))) for _ in range(80)]
    hourly = spark.createDataFrame(rows, "itemCode string, userCode string, hour long, clicks long")
    want = set()
    for end in range(1, 90):
        inside = [r for r in rows if end - 24 <= r[2] < end]
        items = [(-len({r[1] for r in inside if r[0] == i}), -sum(r[3] for r in inside if r[0] == i), i) for i in {r[0] for r in inside}]
        want |= {(end, place, i, -users, -n) for place, (users, n, i) in enumerate(sorted(items)[:2], 1)}
    got = trending.trending_items(hourly, k=2).withColumn("windowEnd", F.unix_seconds("windowEnd") / 3600)
    assert {tuple(r) for r in got.collect()} == want


def test_purchases_are_predicted_from_the_weeks_before(spark, workdir):
    def rows(user, days, name="page_view"):
        return [(f"{user}{day}{name}", dt.datetime(2026, 11, 1, 12) + dt.timedelta(day), user, name) for day in days]

    # Made-up users: buyers fill carts every day and pay every week, others only look.
    table = rows(None, [29])
    for i in range(30):
        table += rows(f"buyer{i}", range(0, 29, 2), "add_to_cart") + rows(f"buyer{i}", (5, 12, 18, 25), "pay_success")
        table += rows(f"other{i}", range(i % 3, 29, 3))
    events = spark.createDataFrame(table, EVENTS)
    got = purchases.predict_purchases(events, f"{workdir}/out").collect()
    assert len(got) == 60
    assert all(r.label == r.userCode.startswith("buyer") and (r.probability > 0.5) == (r.label == 1) for r in got)
    # Scored for the week from day 23 on: seven or eight days with a cart event, one payment or two.
    assert {r.events for r in got if r.label == 1} == {9}
    assert spark.read.parquet(f"{workdir}/out/coming_week").where("probability > 0.5").count() == 30
    idle = events.where("eventName = 'page_view'")
    assert {r.probability for r in purchases.predict_purchases(idle, f"{workdir}/idle").collect()} == {0.0}
    assert purchases.predict_purchases(events.limit(0), f"{workdir}/none").collect() == []
