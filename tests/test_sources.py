"""Sources and sinks: round trips through files written here."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

from pyspark.sql import functions as F

from tickerpulse import schemas as S
from tickerpulse.functions import snapshot_name
from tickerpulse.operators import quotes as QT
from tickerpulse.sources import (
    append_collection,
    overwrite_collection,
    read_post_batches,
    read_quote_snapshots,
    read_tweet_batches,
    scan_collection,
    scan_landing_files,
    read_json_snapshots,
    write_json_snapshot,
)
from tickerpulse.sources.archive import archive_quote_snapshots, quote_archive_summary, read_quote_archive


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_tweet_batches_keep_long_ids_and_skip_empty_files(spark, tmp_path):
    root = str(tmp_path / "tweets")
    # A made-up tweet whose id is written as a JSON number.
    _write(root, "twitter_sp500_20240601_080000.json",
           '[\n {"id": 1700000000000000001, "text": "hola", "created_at": "2024-06-01T08:00:00Z"}\n]')
    _write(root, "twitter_sp500_20240602_080000.json", "[]")
    _write(root, "notes.txt", "not json")
    rows = read_tweet_batches(spark, root, with_file=True, default_lang="es").collect()
    assert [(r.id, r.lang, r.fetched_at) for r in rows] == [
        ("1700000000000000001", "es", dt.datetime(2024, 6, 1, 8, 0, 0))
    ]


def test_post_batches_recover_subreddit(spark, tmp_path):
    root = str(tmp_path / "posts")
    _write(root, "stocks_posts_20240103_080000.json", json.dumps([{"id": "t3_x", "title": "t", "url": "u"}]))
    row = read_post_batches(spark, root).first()
    assert row.subreddit == "stocks" and "file_name" not in row.asDict()


def test_landing_scan_and_quote_snapshots(spark, tmp_path):
    # Made-up responses for the test, including an error reply.
    root = str(tmp_path / "alpha")
    _write(os.path.join(root, "1"), "SPY_20240103_000000.json",
           '{"Meta Data": {"2. Symbol": "SPY"}, \n "Time Series (Daily)": {"2024-01-02": {"4. close": "1.5"}}\n}\n')
    _write(os.path.join(root, "2"), "SPY_20240104_000000.json.tmp", "{}")
    _write(os.path.join(root, "3"), "SPY_20240105_000000.json", '{"Error Message": "bad call"}')
    assert sorted(r.file_name for r in scan_landing_files(spark, root).collect()) == [
        "SPY_20240103_000000.json", "SPY_20240105_000000.json"
    ]
    snaps = read_quote_snapshots(spark, root).collect()
    assert len(snaps) == 1 and snaps[0].snapshot[S.TIME_SERIES]["2024-01-02"]["4. close"] == "1.5"


def test_overwrite_with_empty_result_empties_the_table(spark, tmp_path):
    target = str(tmp_path / "processed")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    overwrite_collection(df, target)
    append_collection(df, target)
    assert scan_collection(spark, target).count() == 4
    overwrite_collection(df.filter("x > 5"), target)
    assert scan_collection(spark, target).count() == 0


def test_json_snapshot_round_trip_keeps_nulls(spark, tmp_path):
    root = str(tmp_path / "snapshots")
    at = dt.datetime(2024, 1, 1, 8, 0, 0)
    df = spark.createDataFrame([(at, "a", None), (at, "b", 3)], "as_of timestamp, id string, score bigint")
    write_json_snapshot(df.withColumn("snapshot", snapshot_name("investing_posts", "as_of")).drop("as_of"), root)
    folders = sorted(os.listdir(root))
    assert "snapshot=investing_posts_20240101_080000.json" in folders
    folder = os.path.join(root, "snapshot=investing_posts_20240101_080000.json")
    parts = [f for f in os.listdir(folder) if f.endswith(".txt")]
    text = "".join(open(os.path.join(folder, f), encoding="utf-8").read() for f in parts)
    assert '{"id":"a","score":null}' in text
    back = read_json_snapshots(spark, root, "id string, score bigint").orderBy("id").collect()
    assert [tuple(r) for r in back] == [("a", None), ("b", 3)]


def test_a_fetch_without_results_leaves_an_empty_snapshot(spark, tmp_path):
    root = str(tmp_path / "snapshots")
    found = spark.createDataFrame([("one.json", "a")], "snapshot string, id string")
    fetches = spark.createDataFrame([("one.json",), ("two.json",)], "snapshot string")
    write_json_snapshot(found, root, fetches=fetches)
    texts = {r.snapshot: r.value for r in spark.read.text(root).collect()}
    assert texts == {"one.json": '[{"id":"a"}]', "two.json": "[]"}


def test_quote_archive_reads_back_what_was_written(spark, tmp_path):
    # Made-up responses with a null leaf, an impossible date and line breaks.
    body = """{
  "Meta Data": {"2. Symbol": "spy "},
  "Time Series (Daily)": {
    "2024-02-30": {"4. close": "1.50", "5. volume": null},
    "2024-02-28": {"1. open": "1", "5. volume": "7"}
  }
}"""
    rows = [
        (1, "spy_20240301_070000.json", body),
        (2, "spy_20240301_070000.json", body),
        (3, 'a"b_20240401_070000.json', '{"Time Series (Daily)": null}'),
        (4, "spy_20240401_070000.json", '{"Note": "limit reached"}'),
    ]
    files = spark.createDataFrame(rows, "file_id bigint, file_name string, body string")
    location = str(tmp_path / "archive")
    for _ in range(2):
        archive_quote_snapshots(files, location)
        archive = read_quote_archive(spark, location)
        assert archive.count() == 3
        got = QT.quotes_pipeline(archive).collect()
        assert Counter(got) == Counter(QT.quote_bars(files).collect()) and len(got) == 4
        summary = {str(r.month): tuple(r)[1:] for r in quote_archive_summary(archive).collect()}
        assert summary == {"2024-03-01": (2, 1, 4, 14), "2024-04-01": (1, 0, 0, None)}
