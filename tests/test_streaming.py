from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pytest
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shoplens.streaming import files as fs

BASE = 1_790_000_000


def _write_file(folder, name, lines, mtime):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(x + "\n" for x in lines))
    os.utime(path, (mtime, mtime))


# Made-up log files: case variants, empty and space-led lines, a tab.
LOGS = {
    "a.log": ["INFO start", "INFO  x", "", " lead", "   ", "Info y", "WARN\tz"],
    "b.log": ["INFO one", "ERROR two", "ERROR three", "solo"],
    "c.log": ["DEBUG d", "INFO e"],
}


def _counts(df):
    return {(r.path, r.token): r["count"] for r in df.collect()}


def test_token_counts_per_file_and_restart(spark, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    _write_file(landing, "a.log", LOGS["a.log"], BASE)
    _write_file(landing, "b.log", LOGS["b.log"], BASE + 10)
    lines = fs.watch_text_files(spark, landing, files_per_batch=1, relative_to=landing, line_sep="\n")
    fs.run_token_counts(lines, out, ck, trigger=None).awaitTermination()
    first = fs.read_batches(spark, out)
    assert first.select("batch_id").distinct().count() == 2

    _write_file(landing, "c.log", LOGS["c.log"], BASE + 20)
    lines = fs.watch_text_files(spark, landing, files_per_batch=1, relative_to=landing, line_sep="\n")
    fs.run_token_counts(lines, out, ck, trigger=None).awaitTermination()
    result = fs.read_batches(spark, out)
    assert result.select("batch_id").distinct().count() == 3
    got = _counts(result)
    assert got[("a.log", "INFO")] == 2
    assert got[("a.log", "")] == 3
    assert got[("a.log", "Info")] == 1
    assert got[("a.log", "WARN\tz")] == 1
    assert got[("b.log", "ERROR")] == 2
    assert got[("c.log", "INFO")] == 1
    assert sum(got.values()) == sum(len(v) for v in LOGS.values())


def test_top_tokens_and_since(spark, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    _write_file(landing, "old.log", ["A x"] * 3, BASE)
    _write_file(landing, "new.log", ["B x", "B y", "C z", "D"], BASE + 100)
    since = dt.datetime.fromtimestamp(BASE + 50, tz=dt.timezone.utc)
    lines = fs.watch_text_files(spark, landing, since=since, relative_to=landing)
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    fs.run_token_counts(lines, out, ck, top=2, trigger=None).awaitTermination()
    rows = sorted((r.path, r["rank"], r.token, r["count"]) for r in fs.read_batches(spark, out).collect())
    assert rows == [("new.log", 1, "B", 2), ("new.log", 2, "C", 1)]


def test_batch_results_cut_per_batch(spark, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    _write_file(landing, "a.log", LOGS["a.log"], BASE)
    _write_file(landing, "b.log", LOGS["b.log"], BASE + 10)
    lines = fs.watch_text_files(spark, landing, relative_to=landing)
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    order = [F.desc("count"), F.asc("token")]
    query = fs.run_batch_results(
        lines, lambda b: fs.first_token_counts(b).groupBy("token").agg(F.sum("count").alias("count")),
        order, out, ck, limit=2, trigger=None,
    )
    query.awaitTermination()
    rows = sorted((r.token, r["count"]) for r in fs.read_batches(spark, out).collect())
    assert rows == [("", 3), ("INFO", 3)]


def _record(topic, part, offset, value, second):
    key = None if offset % 2 else b"device"
    data = None if value is None else value.encode("utf-8")
    ts = dt.datetime(2026, 11, 1, 0, 0, second, tzinfo=dt.timezone.utc)
    return (key, data, topic, part, offset, ts, 0)


# Made-up messages: a click, a replayed copy, a null value, broken and scalar JSON,
# a value with an embedded newline.
MESSAGES = [
    [
        _record("t-a", 0, 1, '{"loginUserId": "7", "eventName": "click_goodsDetails", "eventVariable": {"commodity_no": "11"}}', 1),
        _record("t-a", 0, 2, None, 2),
        _record("t-b", 1, 5, "heartbeat", 3),
    ],
    [
        _record("t-a", 0, 1, '{"loginUserId": "7", "eventName": "click_goodsDetails", "eventVariable": {"commodity_no": "11"}}', 1),
        _record("t-a", 0, 3, '{\n "loginUserId": "7",\n "eventName": "click_goodsDetails",\n "eventVariable": {"commodity_no": "11"}\n}', 4),
        _record("t-b", 1, 6, '{"loginUserId": "8", "eventName": "click_goodsDetails"}}', 5),
        _record("t-b", 1, 7, "42", 6),
    ],
]


def _write_records(folder, batches):
    schema = pa.schema(
        [
            ("key", pa.binary()),
            ("value", pa.binary()),
            ("topic", pa.string()),
            ("partition", pa.int32()),
            ("offset", pa.int64()),
            ("timestamp", pa.timestamp("us", tz="UTC")),
            ("timestampType", pa.int32()),
        ]
    )
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
        path = os.path.join(folder, f"r-{i:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (BASE + i, BASE + i))


class _Stop(RuntimeError):
    """Raised to stop a query while a batch is half written."""


def test_every_token_is_counted_and_the_report_is_cut(spark, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    _write_file(landing, "many.log", [f"token{i} x" for i in range(250)], BASE)
    out, report = os.path.join(workdir, "out"), os.path.join(workdir, "report")
    lines = fs.watch_text_files(spark, landing, relative_to=landing)
    fs.run_token_counts(lines, out, os.path.join(workdir, "ck"), trigger=None, report_dir=report).awaitTermination()
    assert fs.read_batches(spark, out).count() == 250
    assert fs.read_batches(spark, report).count() == 100


def test_files_of_one_batch_are_counted_and_reported_apart(spark, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    for n in range(3):
        _write_file(landing, f"{n}.log", [f"token{i} x" for i in range(150)], BASE + n)
    out, report = os.path.join(workdir, "out"), os.path.join(workdir, "report")
    lines = fs.watch_text_files(spark, landing, relative_to=landing)
    fs.run_token_counts(lines, out, os.path.join(workdir, "ck"), trigger=None, report_dir=report).awaitTermination()
    assert {r["path"]: r["count"] for r in fs.read_batches(spark, out).groupBy("path").count().collect()} == {
        f"{n}.log": 150 for n in range(3)
    }
    assert [r["count"] for r in fs.read_batches(spark, report).groupBy("path").count().collect()] == [100] * 3
