"""Deletion notices: whole items go from every stored table, everything else stays as it was."""

from __future__ import annotations

import datetime as dt

import pytest

from tickerpulse.operators.erasure import erased_items, without_erased
from tickerpulse.plans import jobs
from tickerpulse.plans import queries as Q
from tickerpulse.session import scratch_dir

EARLY, LATE = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


@pytest.fixture
def notices(spark):
    rows = [
        (1, "tweets", "item", "t1", LATE),
        (2, "tweets", "item", "t1", EARLY),
        (3, "tweets", "author", "ann", LATE),
        (4, "posts", "item", "t4", EARLY),
        (5, "tweets", "item", "never seen", EARLY),
    ]
    return spark.createDataFrame(rows, "notice_id bigint, source string, kind string, target string, received_at timestamp")


def test_author_notice_takes_every_record_of_the_item(spark, notices):
    records = spark.createDataFrame(
        [("t1", "bob"), ("t1", "bob"), ("t2", "ann"), ("t2", None), ("t3", "Ann"), ("t4", None), (None, "ann"), (None, "bob")],
        "id string, author_id string",
    )
    erased = erased_items(records, notices, "tweets", "author_id")
    found = {r["id"]: (r["records"], r["first_notice_at"]) for r in erased.collect()}
    assert found == {"t1": (2, EARLY), "t2": (2, LATE)}
    left = without_erased(records, erased, notices, "tweets", "author_id")
    assert sorted(map(str, left.collect())) == sorted(
        ["Row(id='t3', author_id='Ann')", "Row(id='t4', author_id=None)", "Row(id=None, author_id='bob')"]
    )


def test_stored_tables_hold_the_rest_and_a_second_run_erases_nothing(spark, sf001):
    names = ("raw_tweets", "raw_posts", "tweet_labels")
    given = {name: spark.read.parquet(f"{sf001}/{name}.parquet") for name in names}
    asked = spark.read.parquet(f"{sf001}/deletion_notices.parquet")
    store = scratch_dir(spark, "erasure")
    report = spark.read.parquet(jobs.erase_deleted_items(spark, *given.values(), asked, store))
    kept = {name: spark.read.parquet(f"{store}/{name}") for name in names}
    gone = {(r["source"], r["id"]) for r in report.collect()}
    assert {source for source, _ in gone} == {"tweets", "posts"}

    for name, source, key in (("raw_tweets", "tweets", "id"), ("raw_posts", "posts", "id"), ("tweet_labels", "tweets", "tweet_id")):
        want = sorted(str(r) for r in given[name].collect() if (source, r[key]) not in gone)
        assert sorted(map(str, kept[name].collect())) == want
    for folder, name, source in (("twitter", "tweets", "tweets"), ("reddit", "posts", "posts")):
        processed = {(source, r["id"]) for r in spark.read.parquet(f"{store}/{folder}/{name}").collect()}
        assert processed and not processed & gone

    again = jobs.erase_deleted_items(spark, *kept.values(), asked, scratch_dir(spark, "erasure"))
    assert spark.read.parquet(again).isEmpty()


def test_rerun_replaces_the_tables(spark, sf001):
    assert Q.erase_deleted_items(spark, sf001).count() == Q.erase_deleted_items(spark, sf001).count() > 0
