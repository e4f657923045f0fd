"""The old document store: one raw collection of VARIANT records, a catalogue of its fields, and typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.documents import field_instant, field_text, field_whole_number, parse_document, record_fields

#: Collections of the store.
TWEETS, POSTS = "twitter", "reddit"


def read_export(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, rejects) of exported lines (line_id, collection, doc).

    Records hold each document as VARIANT column ``record``, whatever its
    fields; lines that are no JSON object are rejected with their text.
    """
    parsed = lines.withColumn("record", parse_document("doc"))
    return parsed.filter("record is not null").drop("doc"), parsed.filter("record is null").drop("record")


def field_catalogue(records: DataFrame) -> DataFrame:
    """(collection, path, type, documents): every field, its types and how many documents have it so.

    Elements of a list are listed under its path followed by ``[]``.
    """
    fields = records.select("collection", F.explode(record_fields("record")).alias("field")).select("collection", "field.*")
    return fields.groupBy("collection", "path", "type").agg(F.count(F.lit(1)).alias("documents"))


def typed_tweets(records: DataFrame) -> DataFrame:
    """Tweets of the store with typed columns; ``record`` keeps every other field."""
    r = F.col("record")
    return records.filter(F.col("collection") == TWEETS).select(
        "line_id", field_text(r, "_id").alias("object_id"), field_text(r, "id").alias("id"), field_text(r, "author_id").alias("author_id"),
        field_text(r, "text").alias("text"), field_instant(r, "created_at").alias("created_ts"),
        field_whole_number(r, "retweets").alias("retweets"), field_whole_number(r, "likes").alias("likes"), "record",
    )


def typed_posts(records: DataFrame) -> DataFrame:
    """Forum posts of the store with typed columns; ``record`` keeps every other field."""
    r = F.col("record")
    return records.filter(F.col("collection") == POSTS).select(
        "line_id", field_text(r, "_id").alias("object_id"), field_text(r, "id").alias("id"), field_text(r, "author").alias("author"),
        field_text(r, "title").alias("title"), field_text(r, "selftext").alias("selftext"), field_instant(r, "created_utc").alias("created_ts"),
        field_whole_number(r, "score").alias("score"), field_whole_number(r, "comments").alias("comments"), "record",
    )


def store_history(tweets: DataFrame, posts: DataFrame) -> DataFrame:
    """Typed tweets and posts in one shape; counters of the other kind are null."""
    none = F.lit(None).cast("bigint")
    return tweets.select(
        "line_id", F.lit(TWEETS).alias("collection"), "object_id", "id", F.col("author_id").alias("author"), "text", "created_ts",
        "retweets", "likes", none.alias("score"), none.alias("comments"),
    ).unionByName(
        posts.select(
            "line_id", F.lit(POSTS).alias("collection"), "object_id", "id", "author", F.col("title").alias("text"), "created_ts",
            none.alias("retweets"), none.alias("likes"), "score", "comments",
        )
    )
