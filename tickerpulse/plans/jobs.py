"""The three cleaning jobs: raw collection in, processed table out.

Each job reads its whole raw collection, applies a row-local transform
(no shuffle), replaces its processed table in full, writes the rows it
cannot use to a quarantine table beside it, and previews the ten newest
rows from the table just written (so the preview does not recompute the
transform from the raw input).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.operators import backfill as BF
from tickerpulse.operators import documents as DO
from tickerpulse.operators import erasure as ER
from tickerpulse.operators import posts as P
from tickerpulse.operators import quality as Q
from tickerpulse.operators import quotes as QT
from tickerpulse.operators import salvage as SA
from tickerpulse.operators import tweets as TW
from tickerpulse.sources.collections import append_collection, counted, only_new, overwrite_collection


@dataclass(frozen=True)
class JobResult:
    """Where a job wrote its tables, the preview of the newest rows, and how many rows went to either table."""

    output: str
    quarantine: str
    preview: DataFrame
    written: int
    rejected: int


def run_quotes_job(spark: SparkSession, quote_files: DataFrame, target: str) -> JobResult:
    """Quote responses to typed daily bars.

    ``<target>/bars`` is replaced with one row per series entry of every
    valid response (repeats kept); ``<target>/quarantine`` with the
    malformed and missing-series files and their status.
    """
    bars_path, quarantine_path = f"{target}/bars", f"{target}/quarantine"
    written = counted(overwrite_collection, QT.quote_bars(quote_files), bars_path)
    rejected = counted(overwrite_collection, QT.quote_rejects(quote_files), quarantine_path)
    preview = QT.latest_bars(spark.read.parquet(bars_path))
    return JobResult(bars_path, quarantine_path, preview, written, rejected)


def run_tweets_job(spark: SparkSession, raw_tweets: DataFrame, target: str) -> JobResult:
    """Raw tweets to popular Spanish tweets with hashtags; bad records quarantined."""
    out, quarantine_path = f"{target}/tweets", f"{target}/quarantine"
    written = counted(overwrite_collection, TW.tweets_pipeline(raw_tweets), out)
    rejected = counted(overwrite_collection, Q.quarantine_bad_tweets(raw_tweets), quarantine_path)
    preview = TW.latest_tweets(spark.read.parquet(out))
    return JobResult(out, quarantine_path, preview, written, rejected)


def run_posts_job(spark: SparkSession, raw_posts: DataFrame, target: str) -> JobResult:
    """Raw posts to high-engagement posts with their subreddit; bad records quarantined."""
    out, quarantine_path = f"{target}/posts", f"{target}/quarantine"
    written = counted(overwrite_collection, P.posts_pipeline(raw_posts), out)
    rejected = counted(overwrite_collection, Q.quarantine_bad_posts(raw_posts), quarantine_path)
    preview = P.latest_posts(spark.read.parquet(out))
    return JobResult(out, quarantine_path, preview, written, rejected)


def load_collector_files(collector_files: DataFrame, store: str) -> dict[str, int]:
    """Append the records of saved collector files (file_id, folder, file_name, body) to ``<store>/<folder>``.

    Cut-off files give their whole records and, like empty ones, are listed
    in ``<store>/quarantine`` with the reason.  Files whose records are there
    already are not read again, so a repeated run adds nothing and one that
    was stopped goes on.  Returns how many rows this run added to each table.
    """
    added = {}
    for folder, fields in (("twitter", BF.TWEET_FIELDS), ("reddit", BF.POST_FIELDS)):
        location = f"{store}/{folder}"
        files = only_new(collector_files.filter(F.col("folder") == folder), location, "file_id")
        added[folder] = counted(append_collection, SA.file_records(files, fields, place=True), location)
    quarantine = f"{store}/quarantine"
    damaged = SA.damaged_files(only_new(collector_files, quarantine, "file_id"))
    return added | {"quarantine": counted(append_collection, damaged, quarantine)}


def import_document_store(spark: SparkSession, lines: DataFrame, store: str) -> dict[str, int]:
    """Replace the tables made from an export of the old document store (line_id, collection, doc).

    ``<store>/raw`` holds every document as a VARIANT record,
    ``<store>/twitter`` and ``<store>/reddit`` the typed tweets and posts,
    and ``<store>/quarantine`` the lines that are no JSON object.  Returns the
    number of rows of each table.
    """
    records, rejects = DO.read_export(lines)
    rows = {
        "raw": counted(overwrite_collection, records, f"{store}/raw"),
        "quarantine": counted(overwrite_collection, rejects, f"{store}/quarantine"),
    }
    raw = spark.read.parquet(f"{store}/raw")
    return rows | {
        DO.TWEETS: counted(overwrite_collection, DO.typed_tweets(raw), f"{store}/{DO.TWEETS}"),
        DO.POSTS: counted(overwrite_collection, DO.typed_posts(raw), f"{store}/{DO.POSTS}"),
    }


def erase_deleted_items(
    spark: SparkSession, raw_tweets: DataFrame, raw_posts: DataFrame, tweet_labels: DataFrame, notices: DataFrame, store: str
) -> str:
    """Write every table anew without the tweets and posts that deletion notices cover; returns where the report is.

    ``<store>/raw_tweets``, ``raw_posts`` and ``tweet_labels`` are replaced by
    what is left of the given tables, and the processed tables under
    ``<store>/twitter`` and ``<store>/reddit`` are made from that.  The report
    of erased items is written first and every table follows it, so a run
    that stopped half-way is simply repeated.  ``store`` must not hold the
    tables that are being read.
    """
    report = f"{store}/erased"
    found = ER.erased_items(raw_tweets, notices, "tweets", "author_id").unionByName(
        ER.erased_items(raw_posts, notices, "posts", "author")
    )
    overwrite_collection(ER.count_labels(found, tweet_labels), report)
    erased = spark.read.parquet(report)
    overwrite_collection(ER.without_erased(raw_tweets, erased, notices, "tweets", "author_id"), f"{store}/raw_tweets")
    overwrite_collection(ER.without_erased(raw_posts, erased, notices, "posts", "author"), f"{store}/raw_posts")
    overwrite_collection(ER.labels_without_erased(tweet_labels, erased), f"{store}/tweet_labels")
    run_tweets_job(spark, spark.read.parquet(f"{store}/raw_tweets"), f"{store}/twitter")
    run_posts_job(spark, spark.read.parquet(f"{store}/raw_posts"), f"{store}/reddit")
    return report
