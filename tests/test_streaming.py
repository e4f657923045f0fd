"""Streaming jobs on small arrivals written here: restarts, junk files, late fetches."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F
from tickerpulse.streaming import changes as CH
from tickerpulse.streaming import merge as M
from tickerpulse.streaming import windows as W

TWEET_STREAM = "id string, text string, author_id string, created_at string, " \
    "public_metrics struct<retweet_count:bigint,like_count:bigint>, lang string, is_retweet boolean, file_name string"


def _arrive(landing, arrival, name, content):
    folder = os.path.join(landing, str(arrival))
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(content)


def _tweet(i, rt=20, lang="es", text=None):
    # Made-up tweet records for the test.
    return {"id": str(1700000000000000000 + i), "text": text or f"hola #SP500 {i}", "author_id": "7",
            "created_at": "2024-06-01T14:32:45Z", "public_metrics": {"retweet_count": rt, "like_count": 1},
            "lang": lang, "is_retweet": False}


def _append(spark, src, rows):
    spark.createDataFrame(rows, TWEET_STREAM).write.mode("append").parquet(src)


def _row(i, name, rt):
    return (str(i), f"t{i} #A", "7", "2024-06-01T14:32:45Z", (rt, 1), "es", False, name)


def test_merge_keeps_newest_fetch_when_older_arrives_late(spark, tmp_path):
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "t"), str(tmp_path / "ckpt")

    def run():
        M.merge_tweets_stream(spark, M.source_stream(spark, src, TWEET_STREAM), table, ckpt)

    _append(spark, src, [_row(1, "twitter_sp500_20240605_000000.json", 50)])
    run()
    # An older fetch lands late, and the newer file lands a second time.
    _append(spark, src, [_row(1, "twitter_sp500_20240601_000000.json", 10), _row(1, "twitter_sp500_20240605_000000.json", 50)])
    run()
    run()
    got = M.read_current(spark, table, ["id", "retweets", "n_fetches"]).collect()
    assert [tuple(r) for r in got] == [("1", 50, 2)]


def test_a_batch_writes_the_keys_it_changes(spark, tmp_path):
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "t"), str(tmp_path / "ckpt")
    written = []
    for day, ids in ((1, range(50)), (2, range(3)), (3, (7, 90))):
        _append(spark, src, [_row(i, f"twitter_2024060{day}_000000.json", day) for i in ids])
        M.merge_tweets_stream(spark, M.source_stream(spark, src, TWEET_STREAM), table, ckpt)
        written.append(spark.read.parquet(f"{table}/changes").count() - sum(written))
        if day == 2:
            CH.compact(spark, table, M.RECORD_KEYS)
    assert written == [50, 3, 2]
    got = {r.id: (r.retweets, r.n_fetches) for r in M.read_current(spark, table, ["id", "retweets", "n_fetches"]).collect()}
    assert len(got) == 51 and (got["0"], got["7"], got["8"], got["90"]) == ((2, 2), (3, 2), (1, 1), (3, 1))


def test_hashtag_counts_count_each_tweet_once_across_restarts(spark, tmp_path):
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "t"), str(tmp_path / "ckpt")

    def run():
        W.hashtag_counts(spark, M.source_stream(spark, src, TWEET_STREAM), table, ckpt)

    _append(spark, src, [_row(1, "f_20240601_000000.json", 1), _row(2, "f_20240601_000000.json", 1)])
    run()
    _append(spark, src, [_row(1, "f_20240602_000000.json", 3)])  # a refetch of tweet 1
    run()
    got = W.read_hashtag_counts(spark, table).select("hashtag", "tweets").collect()
    assert [tuple(r) for r in got] == [("a", 2)]


def test_dedup_emits_each_id_once(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "o"), str(tmp_path / "ckpt")
    schema = TWEET_STREAM + ", arrived_at timestamp"
    cols = ["id", "text", "author_id", "created_at", "public_metrics", "lang", "is_retweet", "file_name"]

    def add(rows):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(src)

    import datetime as dt
    t0 = dt.datetime(2024, 6, 1)
    add([_row(1, "b_20240601_000000.json", 1) + (t0,), _row(1, "a_20240601_000000.json", 2) + (t0,)])
    M.dedup_first_seen(spark, M.source_stream(spark, src, schema), cols, out, ckpt)
    add([_row(1, "c_20240601_000000.json", 3) + (t0 + dt.timedelta(hours=1),)])
    M.dedup_first_seen(spark, M.source_stream(spark, src, schema), cols, out, ckpt)
    got = spark.read.parquet(out).collect()
    assert [(r.id, r.file_name, r.public_metrics.retweet_count) for r in got] == [("1", "a_20240601_000000.json", 2)]


def _most_tasks(spark, query) -> int:
    """The largest number of tasks in any stage of a finished stream run."""
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    return max(tracker.getStageInfo(s).numTasks for s in stages)
