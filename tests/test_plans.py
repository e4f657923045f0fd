"""Physical plans: pushdown, pruning, no needless shuffles, bounded top-n."""

from __future__ import annotations

import re

from tickerpulse.operators import quotes as QT
from tickerpulse.plans import queries as Q


def plan(df) -> str:
    """The formatted physical plan, scan details untruncated."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_quote_flattening_has_no_shuffle(spark, sf001):
    p = plan(QT.quote_bars(spark.read.parquet(f"{sf001}/quote_files.parquet")))
    assert "Exchange" not in p and "Generate" in p


def test_hashtag_index_reads_two_columns(spark, sf001):
    p = plan(Q.hashtag_index(spark, sf001))
    assert "ReadSchema: struct<id:string,text:string>" in p


def test_daily_top_tags_limit_before_shuffle(spark, sf001):
    assert "WindowGroupLimit" in plan(Q.top_hashtags_daily(spark, sf001))


def test_tweet_sentiment_combines_words_before_shuffle(spark, sf001):
    p = plan(Q.tweet_lexicon_sentiment(spark, sf001))
    # The lexicon is broadcast, and word weights are partially averaged
    # before the per-tweet shuffle.
    assert "BroadcastHashJoin" in p
    partial = re.search(r"\((\d+)\) HashAggregate\n(?:[^(\n].*\n)*?Functions \[\d+\]: \[partial_count\(weight", p)
    assert partial is not None
    node = int(partial.group(1))
    tree = p.split("\n\n")[0]
    assert re.search(rf"Exchange \({node + 1}\)\n\s*\+- HashAggregate \({node}\)", tree)


def test_quote_responses_are_read_once(spark, sf001):
    for query in (Q.weekly_bars, Q.daily_returns, Q.bars_latest_version):
        assert len(re.findall(r"^ReadSchema: .*\bbody\b", plan(query(spark, sf001)), re.M)) == 1


def test_sentiment_per_day_reads_no_authors(spark, sf001):
    assert "author_id" not in plan(Q.sentiment_ewma(spark, sf001))
