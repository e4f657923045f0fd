"""History from old collector files, which lack a tweet's language and retweet flag and a post's forum."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.operators import posts as P
from tickerpulse.operators import tweets as TW

#: The fields that collectors save of a tweet and of a forum post.
TWEET_FIELDS = "id string, text string, author_id string, created_at string, retweets bigint, likes bigint"
POST_FIELDS = (
    "id string, title string, author string, score bigint, comments bigint, created_utc double, url string, selftext string"
)


def collector_history(tweets: DataFrame, posts: DataFrame, searched_lang: str = "es") -> DataFrame:
    """One processed history of saved tweets and posts, by the rules of the tweet and post jobs.

    Both inputs carry the ``file_name`` they were read from.  Tweets take the
    language that their search asked for, posts the forum that their file is
    named after.
    """
    popular = (
        tweets.withColumn("lang", F.lit(searched_lang))
        .transform(TW.normalize_tweet_times)
        .transform(TW.filter_popular_tweets, searched_lang)
        .transform(TW.add_hashtags)
    )
    relevant = posts.transform(P.recover_subreddit).transform(P.normalize_post_times).transform(P.filter_relevant_posts)
    return popular.select(
        F.lit("tweets").alias("source"),
        "file_name",
        "id",
        F.col("author_id").alias("author"),
        "text",
        "created_ts",
        "hashtags",
        F.lit(None).cast("string").alias("subreddit"),
    ).unionByName(
        relevant.select(
            F.lit("posts").alias("source"),
            "file_name",
            "id",
            "author",
            F.col("title").alias("text"),
            "created_ts",
            F.lit(None).cast("array<string>").alias("hashtags"),
            "subreddit",
        )
    )
