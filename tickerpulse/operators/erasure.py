"""Deletion notices: which tweets and posts they cover, and tables without them.

A notice names an item by id or an author.  An author may stand on some
records of an item only (later fetches lose names), so the item is erased as
a whole: every record with its id goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _notices(notices: DataFrame, source: str, kind: str, key: str) -> DataFrame:
    """Each target of one kind of notice with its first receipt; notices sent again change nothing."""
    wanted = notices.filter((F.col("source") == source) & (F.col("kind") == kind) & F.col("target").isNotNull())
    return wanted.groupBy(F.col("target").alias(key)).agg(F.min("received_at").alias("notice_at"))


def erased_items(records: DataFrame, notices: DataFrame, source: str, author: str) -> DataFrame:
    """(source, id, records, first_notice_at) for every item of ``records`` that a notice covers.

    ``author`` names the column that author notices refer to.  Records are
    counted per item and author before anything is joined, so an item that
    was fetched often, or an author with a large share of all records, costs
    one row per item.
    """
    counted = records.filter(F.col("id").isNotNull()).groupBy("id", F.col(author).alias("author")).agg(
        F.count(F.lit(1)).alias("records")
    )
    by_author = counted.join(_notices(notices, source, "author", "author"), "author", "left")
    items = by_author.groupBy("id").agg(F.sum("records").alias("records"), F.min("notice_at").alias("author_notice_at"))
    named = items.join(_notices(notices, source, "item", "id"), "id", "left")
    first = F.least("author_notice_at", "notice_at")
    return named.filter(first.isNotNull()).select(
        F.lit(source).alias("source"), "id", "records", first.alias("first_notice_at")
    )


def without_erased(records: DataFrame, erased: DataFrame, notices: DataFrame, source: str, author: str) -> DataFrame:
    """``records`` without those of erased items.

    A record without an id belongs to no item; it goes when its own author
    is named.
    """
    authors = _notices(notices, source, "author", author).select(author)
    ids = erased.filter(F.col("source") == source).select("id")
    return records.join(ids, "id", "left_anti").join(authors, author, "left_anti").select(records.columns)


def labels_without_erased(labels: DataFrame, erased: DataFrame) -> DataFrame:
    """Hand labels without those of erased tweets."""
    ids = erased.filter(F.col("source") == "tweets").select(F.col("id").alias("tweet_id"))
    return labels.join(ids, "tweet_id", "left_anti").select(labels.columns)


def count_labels(erased: DataFrame, labels: DataFrame) -> DataFrame:
    """The erased items with ``labels``, the number of hand labels that go with each; 0 for posts."""
    held = labels.groupBy(F.lit("tweets").alias("source"), F.col("tweet_id").alias("id")).agg(
        F.count(F.lit(1)).alias("labels")
    )
    return erased.join(held, ["source", "id"], "left").select(
        "source", "id", "records", F.coalesce("labels", F.lit(0)).alias("labels"), "first_notice_at"
    )
