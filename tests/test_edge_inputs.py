"""Rows that landed data rarely has, with stated answers.  All records are made up for these tests."""

from __future__ import annotations

import datetime as dt
import time

import pytest

from tickerpulse.functions import parse_price, parse_trade_date
from tickerpulse.operators import quality as Q
from tickerpulse.operators import quotes as QT
from tickerpulse.operators import replay as RP
from tickerpulse.operators import timeseries as TS
from tickerpulse.plans import queries
from tickerpulse.streaming.changes import read_latest
from tickerpulse.streaming.merge import merge_latest, source_stream

POST = (
    "id string, file_name string, title string, author string, score long, comments long, created_utc double, "
    "created_ts timestamp, url string, selftext string, subreddit string, fetched_at timestamp"
)


def post(name: str, score: int, created: dt.datetime, fetched: dt.datetime):
    stamp = created.replace(tzinfo=dt.timezone.utc).timestamp()
    return (name, f"{name}_{fetched:%Y%m%d}", "t", None, score, 0, stamp, created, "u", "", "investing", fetched)


@pytest.mark.parametrize("rival, daily", [
    (("old", 1_000_000, dt.datetime(2021, 1, 1), dt.datetime(2024, 1, 2, 7)), (10, 6, 0, 7, 0)),
    (("close", 4_085, dt.datetime(2024, 1, 5, 7, 30), dt.datetime(2024, 1, 5, 7, 45)), (100, 7, 0, 7, 30)),
])
def test_hot_listing_keeps_posts_that_still_rank(spark, rival, daily):
    score, h, m, fh, fm = daily
    rows = [post(*rival)] + [
        post(f"d{d}", score, dt.datetime(2024, 1, d, h, m), dt.datetime(2024, 1, d, fh, fm)) for d in range(2, 13)
    ]
    top = RP.hot_posts_fetch(spark.createDataFrame(rows, POST), limit=1)
    assert [r.id for r in top.filter("fetch_date = date'2024-01-10'").collect()] == [rival[0]]


def test_merge_counts_files_and_loses_no_part_of_one(spark, tmp_path):
    source, table = str(tmp_path / "source"), str(tmp_path / "current")
    schema = "id string, price double, fetched_at timestamp, file_id int, file_name string"
    at, later = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    batches = [
        [("a", 1.0, at, 9, "f1")], [("b", 2.0, at, 9, "f1")], [("a", 3.0, at, 3, "f1")], [("a", 4.0, later, 5, "f2")],
        [("a", 5.0, at, 1, "f0")],
    ]
    seen = []
    for rows in batches:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(source)
        merge_latest(source_stream(spark, source, schema), ["id"], ["price", "fetched_at"], "file_id", table, f"{table}_state")
        seen.append({r.id: (r.price, r.n_fetches) for r in read_latest(spark, table, ["id"]).collect()})
    assert seen[1] == {"a": (1.0, 1), "b": (2.0, 1)}
    assert seen[2]["a"] == (3.0, 1) and seen[3]["a"] == (4.0, 2) and seen[4]["a"] == (4.0, 3)


def test_white_space_of_any_kind_is_blank(spark):
    schema = "id string, text string, created_at string, public_metrics struct<retweet_count: long, like_count: long>, lang string, file_name string"
    rows = [("1", "\n\t\u3000\u00a0", "2024-01-01T00:00:00Z", (1, 1), "es", "f"), ("2", "hola", "2024-01-01T00:00:00Z", (1, 1), "\t", "f")]
    got = {r.id: r.reason for r in Q.quarantine_bad_tweets(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"1": "no_text", "2": "no_lang"}


def test_quote_body_must_be_one_object(spark):
    bodies = {
        '{"Note": "x"} trailing': "malformed", '{"Note": "x"}{"Note": "y"}': "malformed", '{"Note": "x"},{"a": 1}': "malformed",
        '{"Note": "x"}\n ': "missing_series", '{"Time Series (Daily)": {}}': "ok", "[1]": "malformed", "": "malformed",
    }
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r.body: r.s for r in rows.withColumn("s", QT.payload_status("body")).collect()} == bodies


def test_prices_are_decimal_numbers(spark):
    texts = {"1.5": 1.5, " 2 ": 2.0, ".5": 0.5, "1e3": 1000.0, "NaN": None, "Infinity": None, "1.5d": None, "": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.p for r in rows.withColumn("p", parse_price("t")).collect()} == texts
    with pytest.raises(Exception, match="unreadable price: NaN"):
        rows.filter("t = 'NaN'").select(parse_price("t", strict=True)).collect()
    with pytest.raises(Exception, match="unreadable date: 2024-02-30"):
        spark.createDataFrame([("2024-02-30",)], "t string").select(parse_trade_date("t", strict=True)).collect()


def test_volume_after_days_without_trade(spark):
    rows = [("A", dt.date(2024, 1, 1) + dt.timedelta(d), 0 if d < 20 else 7) for d in range(21)]
    got = TS.volume_spikes(spark.createDataFrame(rows, "symbol string, date date, volume long")).collect()
    assert [(r.volume, r.ratio) for r in got] == [(7, None)]


def test_results_of_two_inputs_stay_readable(spark, data_root):
    first = queries.tweets_job(spark, f"{data_root}/sf0.001")
    rows = first.count()
    second = queries.tweets_job(spark, f"{data_root}/sf0.01")
    assert first.count() == rows < second.count()


@pytest.mark.parametrize("name, unread", [
    ("sample_tweets_by_lang", "text"), ("top_authors", "text"), ("subreddit_engagement_daily", "selftext"), ("sentiment_ewma", "selftext"),
])
def test_unused_columns_are_not_read(spark, data_root, name, unread):
    plan = getattr(queries, name)(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    reads = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert reads and not any(f"{unread}:" in line.split("ReadSchema")[1] for line in reads)
