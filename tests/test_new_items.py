"""Tiles, versions, related items and recommendations of new items."""

from __future__ import annotations

import collections
import itertools
import os

import pytest
from helpers import assert_same_rows, duck
from pyspark.sql import functions as F

from shoplens.operators import tiles
from shoplens.plans import new_items, related_items
from shoplens.plans import recommender as rc
from shoplens.session import scratch_path
from shoplens.sources import versions


def test_members_of_tiles_meet_once(spark):
    rows = spark.range(57).selectExpr("id", "id % 2 = 0 or id > 5 as big")
    met = collections.Counter()
    groups = collections.defaultdict(list)
    for r in tiles.in_tile_pairs(rows, ["big"], "id", 10).collect():
        groups[r.big, r.low, r.high].append((r.id, r.tile))
    for (_, low, high), members in groups.items():
        met.update((a, b) for (a, s), (b, t) in itertools.combinations(sorted(members), 2) if low == high or s != t)
    assert set(met.values()) == {1}
    assert len(met) == 54 * 53 // 2 + 3


@pytest.fixture(scope="module")
def events(spark):
    """Made-up clicks: one account that clicks everything, small groups of users, and users without clicks."""
    clicks = [("qa", f"i{n:02d}") for n in range(40) for _ in range(2)]
    clicks += [(f"u{n}", f"i{(n * 3 + k) % 40:02d}") for n in range(12) for k in range(n % 5 + 1)]
    rows = [(f"{i:04d}", i * 37 % 101, user, "click_goodsDetails", (item,)) for i, (user, item) in enumerate(clicks)]
    rows += [("x1", 1, "idle", "page_view", None), ("x2", 2, None, "click_goodsDetails", ("i00",))]
    schema = "_id string, at int, loginUserId string, eventName string, eventVariable struct<commodity_no: string>"
    return spark.createDataFrame(rows, schema).withColumns(
        {"time": F.timestamp_seconds("at"), "receivedTime": F.timestamp_seconds("at")}
    )


@pytest.mark.parametrize("tile", [3, 1_000])
def test_clicked_together_matches_sql(spark, data_root, tile, monkeypatch):
    monkeypatch.setattr(related_items, "TILE_ITEMS", tile)
    for scale in ("odd", "sf0.001"):
        data_dir = os.path.join(data_root, scale)
        got = related_items.items_clicked_together(spark, data_dir)
        assert_same_rows(got, duck(data_dir), related_items.CLICKED_TOGETHER_SQL)


def test_broad_accounts_are_not_paired_item_by_item(spark, monkeypatch):
    """Made-up clicks: three accounts with most of 300 items each, and users with a few."""
    monkeypatch.setattr(related_items, "TILE_ITEMS", 50)
    items = {f"qa{n}": {f"i{i:03d}" for i in range(300) if i % 7 != n} for n in range(3)}
    items |= {f"u{n}": {f"i{(n * 11 + k * k) % 310:03d}" for k in range(n % 6 + 1)} for n in range(80)}
    rows = [(user, "click_goodsDetails", (item,)) for user, own in items.items() for item in own]
    clicks = spark.createDataFrame(rows, "loginUserId string, eventName string, eventVariable struct<commodity_no: string>")
    clicks = clicks.withColumns({"_id": F.expr("uuid()"), "time": F.timestamp_seconds(F.lit(0))})
    paired, linked_items = [], related_items.linked_items

    def counted(pairs):
        found = linked_items(pairs)
        paired.append(found.count())
        return found

    monkeypatch.setattr(related_items, "linked_items", counted)
    got = {(r.itemCode, r.position): (r.otherCode, r.users) for r in related_items.clicked_together(clicks, 4).collect()}
    assert sum(paired) < 3_000
    links = collections.defaultdict(collections.Counter)
    for own in items.values():
        for a, b in itertools.permutations(own, 2):
            links[a][b] += 1
    want = {
        (a, place): pair
        for a, others in links.items()
        for place, pair in enumerate(sorted(others.items(), key=lambda x: (-x[1], x[0]))[:4], 1)
    }
    assert got == want


def test_interrupted_save_keeps_the_old_version(spark):
    path = scratch_path(spark, "versions")
    assert versions.current_version(spark, path) is None
    first = versions.new_version(spark, path)
    spark.range(1).write.parquet(f"{first}/a")
    versions.publish(spark, first)
    half = versions.new_version(spark, path)
    spark.range(2).write.parquet(f"{half}/a")
    assert half != first and spark.read.parquet(f"{versions.current_version(spark, path)}/a").count() == 1
    assert versions.new_version(spark, path) not in (first, half)
    versions.publish(spark, half)
    assert spark.read.parquet(f"{versions.current_version(spark, path)}/a").count() == 2


def test_retraining_keeps_ids(spark, events):
    path = scratch_path(spark, "recommender")
    rc.retrain_recommender(events.where("loginUserId <> 'u1' and eventVariable.commodity_no > 'i04'"), path)
    before = rc.load_recommender(spark, path)
    old = {r.itemCode: r.itemId for r in before.items.collect()}
    rc.retrain_recommender(events, path)
    after = rc.load_recommender(spark, path)
    new = {r.itemCode: r.itemId for r in after.items.collect()}
    assert sorted(new.values()) == list(range(40)) and old.items() <= new.items()
    assert [new[f"i{n:02d}"] for n in range(5)] == list(range(len(old), 40))
    assert {r.userCode: r.userId for r in after.users.collect()}["u1"] == before.users.count() + 1


def test_new_items_follow_scores_or_popularity(spark, events):
    path = scratch_path(spark, "recommender")
    rc.click_training_job(events, path)
    saved = rc.load_recommender(spark, path)
    rows = new_items.new_item_recommendations(events, path).collect()
    clicked = collections.defaultdict(set)
    counts = collections.Counter()
    for r in rc.click_pairs(events).collect():
        clicked[r.userCode].add(r.itemCode)
        counts[r.itemCode] += 1
    codes = {r.itemId: r.itemCode for r in saved.items.collect()}
    vectors = {codes[r.id]: r.features for r in saved.model.itemFactors.collect()}
    names = {r.userId: r.userCode for r in saved.users.collect()}
    users = {names[r.id]: r.features for r in saved.model.userFactors.collect()}
    got = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: r.position):
        got[r.userCode].append(r)
        assert r.source == ("model" if r.userCode in users else "popular") and r.itemCode not in clicked[r.userCode]
    assert set(got) | {"qa"} == {"idle", *clicked}
    for user, listed in got.items():
        assert [r.position for r in listed] == list(range(1, len(listed) + 1))
        left = (vectors.keys() if user in users else counts.keys()) - clicked[user]
        assert len(listed) == min(10, len(left))
        if user in users:
            score = {i: sum(a * b for a, b in zip(users[user], vectors[i], strict=True)) for i in left}
            best = sorted(score.values(), reverse=True)[:10]
            assert [r.score for r in listed] == pytest.approx(best, rel=1e-4, abs=1e-5)
            assert [score[r.itemCode] for r in listed] == pytest.approx(best, rel=1e-4, abs=1e-5)
        else:
            assert [r.itemCode for r in listed] == sorted(left, key=lambda i: (-counts[i], i))[:10]


def test_popular_new_items_match_sql(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    table = spark.read.parquet(f"{data_dir}/custom_events.parquet")
    users = table.where("loginUserId is not null").select(F.col("loginUserId").alias("userCode")).distinct()
    got = new_items.popular_new_items(users, rc.click_pairs(table))
    assert_same_rows(got, duck(data_dir), new_items.POPULAR_NEW_ITEMS_SQL)


def test_ranking_report_counts_new_items(events):
    clicks = [(r.loginUserId, r.eventVariable.commodity_no) for r in events.where("_id not like 'x%'").orderBy("at", "_id").collect()]
    cut = len(clicks) * 80 // 100
    past = set(clicks[:cut])
    assert clicks[cut:]
    wanted = {c for c in clicks[cut:] if c not in past and c[0] in {u for u, _ in past}}
    counts = collections.Counter(i for _, i in clicks[:cut])
    hits = 0
    for user, item in wanted:
        hits += item in sorted((i for i in counts if (user, i) not in past), key=lambda i: (-counts[i], i))[:10]
    rows = {r.method: r for r in new_items.ranking_report(events).collect()}
    assert rows["popular"].hits == hits and rows["popular"].recall == pytest.approx(hits / len(wanted))
    for r in rows.values():
        assert (r.users, r.new_items) == (len({u for u, _ in wanted}), len(wanted))
    empty = new_items.ranking_report(events.limit(0)).collect()
    assert sorted((r.method, r.users, r.recall) for r in empty) == [("model", 0, None), ("popular", 0, None)]
