from __future__ import annotations

import os

import pytest

from shoplens.cli import build_parser, main


def test_parser_lists_every_job():
    text = build_parser().format_help()
    for job in {
        "event-report",
        "train-click-recommender",
        "batch-recommendations",
        "ratings-recommender",
        "people-summary",
        "census-features",
        "boosted-trees",
        "logistic-regression",
        "file-tokens",
        "message-archive",
    }:
        assert job in text


def test_people_and_ratings_jobs_from_files(spark, workdir):
    people_path = os.path.join(workdir, "people.jsonl")
    with open(people_path, "w", encoding="utf-8") as fh:
        fh.write('{"name": "Ana", "age": 30}\n{"name": "Bo"}\n{"name": "Cy", "age": 30}\n')
    counts = main(["people-summary", "--people", people_path, "--out", os.path.join(workdir, "ages")], spark)
    assert {r.age: r["count"] for r in counts.collect()} == {30: 2, None: 1}

    ratings_path = os.path.join(workdir, "ratings.dat")
    with open(ratings_path, "w", encoding="utf-8") as fh:
        for u in range(1, 9):
            for m in range(1, 9):
                if (u + m) % 3:
                    fh.write(f"{u}::{m}::{(u * m) % 5 + 1}::1700000000\n")
        fh.write("bad line\n")
    out = os.path.join(workdir, "lists")
    with pytest.raises(Exception, match="malformed rating line"):
        main(["ratings-recommender", "--ratings", ratings_path, "--out", out], spark).collect()
    summary = main(
        ["ratings-recommender", "--ratings", ratings_path, "--out", out + "2", "--drop-bad-lines"], spark
    ).collect()[0]
    assert summary.ratings == sum(1 for u in range(1, 9) for m in range(1, 9) if (u + m) % 3)
    assert sorted(os.listdir(out + "2")) == [
        "movies_for_chosen_users",
        "movies_for_users",
        "users_for_chosen_movies",
        "users_for_movies",
    ]


def test_message_archive_needs_a_source(spark, workdir):
    with pytest.raises(SystemExit):
        main(["message-archive", "--out", workdir, "--checkpoint", workdir], spark)


def test_report_census_and_stream_jobs(spark, workdir):
    # Made-up CSV export of app events with a padded user code and a missing user.
    events_csv = os.path.join(workdir, "events.csv")
    with open(events_csv, "w", encoding="utf-8") as fh:
        fh.write("_id,time,loginUserId,eventName,eventVariable\n")
        rows = [("1", "7"), ("2", "7"), ("3", " 7"), ("4", ""), ("5", "7")]
        for i, user in rows:
            name = "ugc_video" if i in ("1", "3") else "page_view"
            fh.write(f'{i},2026-11-01T00:00:0{i}Z,"{user}",{name},\n' if user else f"{i},2026-11-01T00:00:0{i}Z,,{name},\n")
    report = main(
        ["event-report", "--events", events_csv, "--format", "csv", "--out", os.path.join(workdir, "rep")], spark
    )
    got = {(r.section, r["rank"]): (r.key, r["count"]) for r in report.collect()}
    assert got[("top_users", 1)] == ("7", 3)
    assert got[("top_users", 2)] == (None, 1) and got[("top_users", 3)] == (" 7", 1)
    assert sorted(os.listdir(os.path.join(workdir, "rep"))) == ["report", "video_events"]

    census_csv = os.path.join(workdir, "adult.data")
    with open(census_csv, "w", encoding="utf-8") as fh:
        fh.write("39, State-gov, 77516, Bachelors, 13, Never-married, Adm, Not-in-family, White, Male, 2174, 0, 40, US, <=50K\n")
        fh.write("50, Self-emp, 83311, Bachelors, 13, Married, Exec, Husband, White, Male, 0, 0, 13, US, >50K\n")
    vectors = main(
        ["census-features", "--census", census_csv, "--out", os.path.join(workdir, "vec"),
         "--vocabulary", os.path.join(workdir, "voc")],
        spark,
    ).collect()
    assert sorted(r.label for r in vectors) == [0.0, 1.0]
    assert all(r.features.size == 5 + 12 for r in vectors)

    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    with open(os.path.join(landing, "a.log"), "w", encoding="utf-8") as fh:
        fh.write("INFO a\nINFO b\nWARN c\n")
    out = os.path.join(workdir, "tokens")
    main(["file-tokens", "--watch", landing, "--out", out, "--checkpoint", os.path.join(workdir, "ck"), "--once"], spark)
    counts = {r.token: r["count"] for r in spark.read.parquet(out).collect()}
    assert counts == {"INFO": 2, "WARN": 1}
