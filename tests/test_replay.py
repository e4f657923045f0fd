"""Single-fetch listings and searches agree with the per-day replays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickerpulse.operators import replay as RP
from tickerpulse.operators import versions as V
from tickerpulse.plans import queries as Q


def test_hot_posts_at_one_instant_matches_the_replay(spark, sf001):
    records = V.post_versions(spark.read.parquet(f"{sf001}/raw_posts.parquet"))
    day = dt.date(2024, 6, 3)
    single = RP.hot_posts(records, dt.datetime(2024, 6, 3, 8, 0, 0)).drop("subreddit")
    replay = RP.hot_posts_fetch(records).filter(F.col("fetch_date") == F.lit(day)).drop("fetch_date")
    assert sorted(map(tuple, single.collect())) == sorted(map(tuple, replay.collect()))


def test_search_at_one_instant_matches_the_replay(spark, sf001):
    tweets = Q.tweets_latest_version(spark, sf001)
    single = RP.search_at(tweets, dt.datetime(2024, 9, 10, 8, 0, 0)).select("id").collect()
    replay = RP.tweet_search_fetch(tweets).filter(F.col("fetch_date") == F.lit(dt.date(2024, 9, 10)))
    assert [r.id for r in single] == [r.id for r in replay.orderBy("rank").collect()]
