"""Approximate queries against exact answers, within their stated error bounds."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from frames import duck
from tickerpulse.functions import extract_hashtags, lower_tags, normalize_lang, parse_timestamp
from tickerpulse.plans import queries as Q
from tickerpulse.plans.reference_sql import reference_sql


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_authors_within_five_percent(spark, tables):
    raw = spark.read.parquet(f"{tables}/raw_tweets.parquet")
    exact = dict(
        raw.select("author_id", F.to_date(parse_timestamp("created_at")).alias("day"))
        .filter(F.col("author_id").isNotNull() & F.col("day").isNotNull())
        .groupBy("day").agg(F.count_distinct("author_id")).collect()
    )
    est = dict(Q.approx_distinct_authors_daily(spark, tables).collect())
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_retweet_quantile_ranks(spark, tables):
    current = Q.tweets_latest_version(spark, tables).filter(F.col("retweets").isNotNull())
    values = defaultdict(list)
    for lang, rt in current.select(normalize_lang("lang"), "retweets").collect():
        values[lang].append(rt)
    got = Q.approx_retweet_quantiles(spark, tables).collect()
    assert {r.lang for r in got} == set(values)
    for r in got:
        xs = sorted(values[r.lang])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = xs.index(v) + 1
            hi = n - xs[::-1].index(v)
            target = math.ceil(q * n)
            assert lo <= target + 0.01 * n and hi >= target - 0.01 * n, (r.lang, q, v)


def test_top_hashtags_bounds(spark, tables):
    current = Q.tweets_latest_version(spark, tables)
    n = current.count()
    tags = current.select(F.explode(lower_tags(extract_hashtags("text")))).collect()
    true = Counter(t[0] for t in tags)
    got = dict(Q.approx_top_hashtags(spark, tables).collect())
    assert len(got) == min(20, len(true))
    for tag, est in got.items():
        assert abs(est - true[tag]) <= 0.001 * n
    twentieth = sorted(true.values(), reverse=True)[min(20, len(true)) - 1]
    must = {t for t, c in true.items() if c > twentieth + 0.002 * n}
    assert must <= set(got)


def test_sample_size_per_language(spark, tables):
    current = Q.tweets_latest_version(spark, tables).select("id", normalize_lang("lang").alias("lang"))
    sizes = dict(current.groupBy("lang").count().collect())
    sample = Q.sample_tweets_by_lang(spark, tables).collect()
    ids = [r.id for r in sample]
    assert len(ids) == len(set(ids))
    kept = Counter(r.lang for r in sample)
    for lang, n in sizes.items():
        assert abs(kept.get(lang, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1
    again = sorted(r.id for r in Q.sample_tweets_by_lang(spark, tables).collect())
    assert again == sorted(ids)


def test_weekly_distinct_authors_within_five_percent(spark, tables):
    raw = spark.read.parquet(f"{tables}/raw_tweets.parquet")
    week = F.date_trunc("week", parse_timestamp("created_at")).cast("date")
    exact = dict(
        raw.filter(F.col("author_id").isNotNull()).select("author_id", week.alias("w")).filter(F.col("w").isNotNull())
        .groupBy("w").agg(F.count_distinct("author_id")).collect()
    )
    est = dict(Q.weekly_distinct_authors(spark, tables).collect())
    assert set(est) == set(exact)
    assert all(abs(est[w] - exact[w]) <= 0.05 * exact[w] for w in exact)


def test_weekly_symbol_activity_within_five_percent(spark, tables):
    got = {(r.symbol, r.week_start): r for r in Q.weekly_symbol_activity(spark, tables).collect()}
    want = duck(tables).execute(reference_sql("weekly_symbol_activity")).fetchall()
    assert len(got) == len(want) > 0
    for symbol, week, tweets, posts, authors in want:
        row = got[symbol, week]
        assert (row.tweets, row.posts) == (tweets, posts)
        assert abs(row.authors_estimate - authors) <= 0.05 * authors
