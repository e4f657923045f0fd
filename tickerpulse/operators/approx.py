"""Approximate aggregates and sampling for dashboards and spot checks.

These use mergeable sketches (HyperLogLog++, Greenwald-Khanna quantiles,
frequent-items) so each task summarises its rows in bounded memory and
only the small sketches are shuffled, whatever the skew of the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions import cashtags, extract_hashtags, lower_tags, normalize_lang, parse_timestamp
from tickerpulse.operators.sentiment import post_text

# Texts that stand for an absent or deleted author of a forum post.
NO_AUTHOR = ("None", "[deleted]")


def daily_author_sketches(raw_tweets: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One HyperLogLog sketch of the distinct authors per UTC day of creation.

    The sketches are small, fixed-size binaries that merge (``hll_union_agg``)
    into weekly or monthly counts without touching the tweets again.  Small
    days stay exact: the sketch keeps individual hashes until it fills.
    """
    rows = raw_tweets.select("author_id", parse_timestamp("created_at").alias("created_ts")).filter(
        F.col("author_id").isNotNull() & F.col("created_ts").isNotNull()
    )
    return rows.groupBy(F.to_date("created_ts").alias("day")).agg(
        F.hll_sketch_agg("author_id", lg_config_k).alias("authors_sketch")
    )


def approx_distinct_authors_daily(raw_tweets: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct authors per UTC day of creation (about 0.8% standard error)."""
    sketches = daily_author_sketches(raw_tweets, lg_config_k)
    return sketches.select("day", F.hll_sketch_estimate("authors_sketch").cast("double").alias("authors_estimate"))


def weekly_distinct_authors(daily_sketches: DataFrame) -> DataFrame:
    """Distinct authors per Monday-based week, from merged daily sketches."""
    week = F.date_trunc("week", F.col("day")).cast("date")
    merged = daily_sketches.groupBy(week.alias("week_start")).agg(
        F.hll_union_agg("authors_sketch").alias("sketch")
    )
    return merged.select("week_start", F.hll_sketch_estimate("sketch").cast("double").alias("authors_estimate"))


def approx_retweet_quantiles(current_tweets: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per language: exact tweet count and approximate median, p90 and p99 of retweets."""
    rows = current_tweets.filter(F.col("retweets").isNotNull()).select(
        normalize_lang("lang").alias("lang"), "retweets"
    )
    q = F.percentile_approx("retweets", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "lang",
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_top_hashtags(current_tweets: DataFrame, k: int = 20, max_items: int = 10000) -> DataFrame:
    """The k most frequent lower-cased tags (once per tweet), from one frequent-items sketch."""
    tags = current_tweets.select(F.explode(lower_tags(extract_hashtags("text"))).alias("tag"))
    top = tags.agg(F.call_function("approx_top_k", F.col("tag"), F.lit(k), F.lit(max_items)).alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("hashtag"), F.col("t.count").cast("long").alias("tweets_estimate")
    )


def sample_by_lang(current_tweets: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each id kept independently with probability ``fraction``, within its language.

    The draw is a hash of (seed, id), not a random-number stream, so a task
    recomputed after an executor loss keeps exactly the same ids.
    """
    scale = 1_000_000
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(scale))
    return current_tweets.select("id", normalize_lang("lang").alias("lang")).filter(
        draw < F.lit(int(round(fraction * scale)))
    )


def symbol_author_days(current_tweets: DataFrame, current_posts: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per cashtag symbol and UTC day: tweets, posts and a mergeable sketch of their authors.

    An item counts once per symbol it names.  Authors of the two platforms
    are different people, so each is hashed with its platform.
    """
    tweets = current_tweets.select(
        "created_ts", cashtags("text").alias("symbols"), F.lit("tweet").alias("kind"), F.col("author_id").alias("author")
    )
    posts = current_posts.select(
        "created_ts",
        cashtags(post_text()).alias("symbols"),
        F.lit("post").alias("kind"),
        F.when(~F.col("author").isin(*NO_AUTHOR), F.col("author")).alias("author"),
    )
    items = tweets.unionByName(posts).filter(F.col("created_ts").isNotNull())
    named = items.select(F.explode("symbols").alias("symbol"), F.to_date("created_ts").alias("day"), "kind", "author")
    return named.groupBy("symbol", "day").agg(
        F.count_if(F.col("kind") == "tweet").alias("tweets"),
        F.count_if(F.col("kind") == "post").alias("posts"),
        F.hll_sketch_agg(F.concat("kind", F.lit(":"), "author"), lg_config_k).alias("authors_sketch"),
    )


def weekly_symbol_activity(author_days: DataFrame) -> DataFrame:
    """Tweets, posts and estimated distinct authors per symbol and Monday-based week, from the daily summaries."""
    week = F.date_trunc("week", F.col("day")).cast("date")
    merged = author_days.groupBy("symbol", week.alias("week_start")).agg(
        F.sum("tweets").alias("tweets"), F.sum("posts").alias("posts"), F.hll_union_agg("authors_sketch").alias("sketch")
    )
    estimate = F.hll_sketch_estimate("sketch").cast("double")
    return merged.select("symbol", "week_start", "tweets", "posts", estimate.alias("authors_estimate"))
