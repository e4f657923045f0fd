"""Social analytics over current tweets and posts: activity, tags, authors.

Aggregations keyed by author or tag meet heavy hitters (one account writes
about a tenth of all tweets; a few tags dominate).  Every aggregation here
is a plain hash aggregation, so each task combines its rows map-side before
the shuffle and a heavy key sends one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions import cashtags, extract_hashtags, lower_tags
from tickerpulse.operators.calendar import align_to_trading_day


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0))


def daily_social_activity(current_tweets: DataFrame, current_posts: DataFrame) -> DataFrame:
    """Items and interactions per platform and UTC day (null counters count 0)."""
    tweets = current_tweets.select(
        F.lit("twitter").alias("platform"), "created_ts", (_zero("retweets") + _zero("likes")).alias("inter")
    )
    posts = current_posts.select(
        F.lit("reddit").alias("platform"), "created_ts", (_zero("score") + _zero("comments")).alias("inter")
    )
    return (
        tweets.unionByName(posts)
        .filter(F.col("created_ts").isNotNull())
        .groupBy("platform", F.to_date("created_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("items"), F.sum("inter").alias("interactions"))
    )


def tweet_tags(current_tweets: DataFrame) -> DataFrame:
    """Current tweets with ``tags``: lower-cased hashtags, once per tweet."""
    return current_tweets.withColumn("tags", lower_tags(extract_hashtags("text")))


def top_hashtags_daily(current_tweets: DataFrame, n: int = 10) -> DataFrame:
    """The n most used tags per UTC day, counted once per tweet; ties by tag."""
    per_tag = (
        tweet_tags(current_tweets.filter(F.col("created_ts").isNotNull()))
        .select(F.to_date("created_ts").alias("day"), F.explode("tags").alias("hashtag"))
        .groupBy("day", "hashtag")
        .agg(F.count(F.lit(1)).alias("tweets"))
    )
    w = Window.partitionBy("day").orderBy(F.col("tweets").desc(), F.col("hashtag"))
    ranked = per_tag.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("day", "rank", "hashtag", "tweets")


def hashtag_index(raw_tweets: DataFrame) -> DataFrame:
    """Every hashtag occurrence of every distinct (id, text), with its 1-based position."""
    texts = raw_tweets.select("id", "text").filter(F.col("text").isNotNull()).distinct()
    return texts.select(
        "id", "text", F.posexplode(extract_hashtags("text")).alias("pos0", "hashtag")
    ).select("id", "text", (F.col("pos0") + 1).cast("int").alias("pos"), "hashtag", F.lower("hashtag").alias("tag_lower"))


def cashtag_mentions_daily(current_tweets: DataFrame) -> DataFrame:
    """Tweets and distinct authors mentioning each cashtag symbol per UTC day."""
    mentions = current_tweets.filter(F.col("created_ts").isNotNull()).select(
        F.to_date("created_ts").alias("day"), "author_id", F.explode(cashtags("text")).alias("symbol")
    )
    return mentions.groupBy("day", "symbol").agg(
        F.count(F.lit(1)).alias("tweets"), F.count_distinct("author_id").alias("authors")
    )


def top_authors(current_tweets: DataFrame, n: int = 100) -> DataFrame:
    """The n most prolific authors with their summed retweets and likes."""
    per_author = (
        current_tweets.filter(F.col("author_id").isNotNull())
        .groupBy("author_id")
        .agg(
            F.count(F.lit(1)).alias("tweets"),
            F.sum(_zero("retweets")).alias("retweets"),
            F.sum(_zero("likes")).alias("likes"),
        )
    )
    order = [F.col("tweets").desc(), F.col("author_id")]
    top = per_author.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "author_id", "tweets", "retweets", "likes")


def subreddit_engagement_daily(current_posts: DataFrame) -> DataFrame:
    """Posts, total score and total comments per lower-cased subreddit and UTC day."""
    return (
        current_posts.filter(F.col("created_ts").isNotNull() & F.col("subreddit").isNotNull())
        .groupBy(F.lower("subreddit").alias("subreddit"), F.to_date("created_ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.sum(_zero("score")).alias("total_score"),
            F.sum(_zero("comments")).alias("total_comments"),
        )
    )


def new_authors_daily(current_tweets: DataFrame) -> DataFrame:
    """Active and first-time authors per UTC day."""
    active = (
        current_tweets.filter(F.col("created_ts").isNotNull() & F.col("author_id").isNotNull())
        .select("author_id", F.to_date("created_ts").alias("day"))
        .distinct()
    )
    first = active.groupBy("author_id").agg(F.min("day").alias("day"))
    new = first.groupBy("day").agg(F.count(F.lit(1)).alias("new_authors"))
    act = active.groupBy("day").agg(F.count(F.lit(1)).alias("active_authors"))
    return act.join(new, "day", "left").select(
        "day", "active_authors", F.coalesce("new_authors", F.lit(0)).alias("new_authors")
    )


def hashtag_cooccurrence(current_tweets: DataFrame) -> DataFrame:
    """Tweets sharing each unordered pair of different tags (tag_a < tag_b).

    Tweets with the same tag set are counted together first, so pairs are
    generated once per distinct tag set rather than once per tweet; the
    pairs of a set come from its sorted array, without any join.
    """
    sets = (
        tweet_tags(current_tweets)
        .select(F.array_sort("tags").alias("tags"))
        .filter(F.size("tags") >= 2)
        .groupBy("tags")
        .agg(F.count(F.lit(1)).alias("w"))
    )
    idx = F.sequence(F.lit(0), F.size("tags") - 2)
    pairs = sets.select(
        "w",
        F.explode(
            F.flatten(
                F.transform(
                    idx,
                    lambda i: F.transform(
                        F.slice("tags", i + 2, F.size("tags")),
                        lambda b: F.struct(F.element_at("tags", i + 1).alias("tag_a"), b.alias("tag_b")),
                    ),
                )
            )
        ).alias("p"),
    )
    return pairs.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")).agg(
        F.sum("w").alias("tweets")
    )


def symbol_sentiment_daily(current_tweets: DataFrame, tweet_scores: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per cashtag symbol and trading day: tweets, distinct authors, scored tweets and mean sentiment.

    Tweets are aligned to the first trading day on or after their
    exchange-local date; a symbol counts once per tweet.
    """
    mentions = current_tweets.select("id", "author_id", "created_ts", F.explode(cashtags("text")).alias("symbol"))
    aligned = align_to_trading_day(mentions, calendar).filter(F.col("trading_date").isNotNull())
    scored = aligned.join(tweet_scores.select("id", "sentiment"), "id", "left")
    return scored.groupBy("symbol", "trading_date").agg(
        F.count(F.lit(1)).alias("tweets"),
        F.count_distinct("author_id").alias("authors"),
        F.count("sentiment").alias("scored"),
        F.avg("sentiment").alias("mean_sentiment"),
    )


def post_cashtag_mentions_daily(current_posts: DataFrame) -> DataFrame:
    """Forum posts and distinct authors mentioning each cashtag per UTC day (title and body)."""
    text = F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("selftext", F.lit("")))
    mentions = current_posts.filter(F.col("created_ts").isNotNull()).select(
        F.to_date("created_ts").alias("day"), "author", F.explode(cashtags(text)).alias("symbol")
    )
    return mentions.groupBy("day", "symbol").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("author").alias("authors")
    )
