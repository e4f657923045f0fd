"""Hourly and sliding-window aggregates over streams of raw tweets.

Late records must still count, however late, so no watermark bounds the
state: distinct counting keeps the (window, key) pairs already seen in the
checkpointed state store, and each micro-batch writes the aggregates that it
changed.  Each window's distinct sets only ever
hold the tweets created in that hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerpulse.functions import extract_hashtags, lower_tags, parse_timestamp
from tickerpulse.operators import sentiment as SE
from tickerpulse.operators import versions as V
from tickerpulse.session import materialize
from tickerpulse.streaming.changes import log_changes, read_latest
from tickerpulse.streaming.tables import VersionedTable, fetch_order, run_available


def _hourly(raw_tweets: DataFrame) -> DataFrame:
    ts = parse_timestamp("created_at")
    return raw_tweets.withColumn("created_ts", ts).filter(F.col("created_ts").isNotNull()).withColumn(
        "window_start", F.date_trunc("hour", "created_ts")
    )


def hashtag_counts(spark: SparkSession, raw_tweets: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Distinct tweets per UTC hour of creation and lower-cased hashtag.

    Refetched and repeated records of a tweet count once: the stream keeps
    (hour, tag, id) in its state and counts only new triples.
    """
    tagged = _hourly(raw_tweets).select(
        "window_start", "id", F.explode(lower_tags(extract_hashtags("text"))).alias("hashtag")
    )
    counts = (
        tagged.dropDuplicates(["window_start", "hashtag", "id"])
        .groupBy("window_start", "hashtag")
        .agg(F.count(F.lit(1)).alias("tweets"))
    )
    return log_changes(counts, table, checkpoint)


def read_hashtag_counts(spark: SparkSession, table: str) -> DataFrame | None:
    """(window_start, hashtag, tweets) as counted so far."""
    return read_latest(spark, table, ["window_start", "hashtag"])


def tweet_rate(spark: SparkSession, raw_tweets: DataFrame, table: str, checkpoint: str) -> None:
    """Per UTC hour: raw records, distinct tweets and distinct authors.

    Records are a plain running count; tweets and authors are distinct
    counts over one de-duplicated stream of (hour, measure, key).  Each
    aggregate has its own checkpoint and result table.
    """
    hourly = _hourly(raw_tweets)
    records = hourly.groupBy("window_start").agg(F.count(F.lit(1)).alias("records"))
    log_changes(records, f"{table}/records", f"{checkpoint}/records")
    keyed = hourly.select(
        "window_start",
        F.explode(
            F.array(
                F.struct(F.lit("tweets").alias("measure"), F.col("id").alias("key")),
                F.struct(F.lit("authors").alias("measure"), F.col("author_id").alias("key")),
            )
        ).alias("m"),
    ).select("window_start", "m.measure", "m.key").filter(F.col("key").isNotNull())
    distinct = (
        keyed.dropDuplicates(["window_start", "measure", "key"])
        .groupBy("window_start", "measure")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    log_changes(distinct, f"{table}/distinct", f"{checkpoint}/distinct")


def read_tweet_rate(spark: SparkSession, table: str) -> DataFrame | None:
    records = read_latest(spark, f"{table}/records", ["window_start"])
    if records is None:
        return None
    distinct = read_latest(spark, f"{table}/distinct", ["window_start", "measure"])
    pivot = distinct.groupBy("window_start").agg(
        F.sum(F.when(F.col("measure") == "tweets", F.col("n"))).alias("tweets"),
        F.sum(F.when(F.col("measure") == "authors", F.col("n"))).alias("authors"),
    )
    return records.join(pivot, "window_start", "left").select(
        "window_start",
        "records",
        F.coalesce("tweets", F.lit(0)).alias("tweets"),
        F.coalesce("authors", F.lit(0)).alias("authors"),
    )


def sentiment_windows(
    spark: SparkSession,
    raw_tweets: DataFrame,
    lexicon: DataFrame,
    table: str,
    checkpoint: str,
    hours: int = 24,
) -> StreamingQuery:
    """Sliding ``hours``-long windows of mean tweet sentiment, one starting every hour.

    Every tweet counts once, as its newest fetch describes it.  The stream
    keeps each tweet's current (fetch, creation time, sentiment) in a keyed
    table; a micro-batch scores only tweets that are new or newer than the
    stored version, and applies the difference to the (count, sum) of the
    windows they fall in: the old version's contribution leaves, the new
    one's enters.
    """
    tweets = VersionedTable(spark, f"{table}/tweets")
    sums = VersionedTable(spark, f"{table}/windows")
    hour_offsets = F.sequence(F.lit(0), F.lit(hours - 1))

    def spread(df: DataFrame, sign: int) -> DataFrame:
        start = F.date_trunc("hour", "created_ts")
        valid = df.filter(F.col("created_ts").isNotNull() & F.col("sentiment").isNotNull())
        return valid.select(
            F.explode(F.transform(hour_offsets, lambda k: start - F.make_dt_interval(F.lit(0), k))).alias("window_start"),
            F.lit(sign).cast("long").alias("tweets"),
            (F.lit(float(sign)) * F.col("sentiment")).alias("total"),
        )

    def write(batch: DataFrame, batch_id: int) -> None:
        typed = V.tweet_versions(batch)
        values = ["text", "created_ts", "lang", "fetched_at"]
        best = typed.groupBy("id").agg(
            F.min_by(F.struct(*values, "file_name"), fetch_order("fetched_at", "file_name")).alias("r")
        ).select("id", *[F.col(f"r.{v}").alias(v) for v in values], F.col("r.file_name").alias("file_name"))
        best = best.withColumn("k", fetch_order("fetched_at", "file_name"))
        old = tweets.read(before=batch_id)
        if old is not None:
            stored = old.select("id", F.col("k").alias("old_k"))
            best = best.join(stored, "id", "left").filter(F.col("old_k").isNull() | (F.col("k") < F.col("old_k")))
            best = best.drop("old_k")
        scored = SE.tweet_lexicon_sentiment(best, lexicon, ["k"]).select("id", "k", "created_ts", "sentiment")
        # Both tables below are derived from the scores several times; score each tweet once.
        fresh = materialize(scored, "scored_tweets")
        delta = spread(fresh, 1)
        kept = old
        if old is not None:
            replaced = old.join(fresh.select("id"), "id", "left_semi")
            delta = delta.unionByName(spread(replaced, -1))
            kept = old.join(fresh.select("id"), "id", "left_anti")
        tweets.write(fresh if kept is None else kept.unionByName(fresh), batch_id)
        previous = sums.read(before=batch_id)
        both = delta if previous is None else previous.unionByName(delta)
        totals = both.groupBy("window_start").agg(F.sum("tweets").alias("tweets"), F.sum("total").alias("total"))
        sums.write(totals.filter(F.col("tweets") > 0), batch_id)

    return run_available(raw_tweets.writeStream.foreachBatch(write), checkpoint)


def read_sentiment_windows(spark: SparkSession, table: str) -> DataFrame | None:
    df = VersionedTable(spark, f"{table}/windows").read()
    if df is None:
        return None
    return df.select("window_start", "tweets", (F.col("total") / F.col("tweets")).alias("mean_sentiment"))
