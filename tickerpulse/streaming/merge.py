"""Keyed tables kept current from streams of raw records.

A streaming aggregation keeps one record per key in its state: stored and
arriving records compete under the same rule as the batch "latest version"
operators, so a file that lands days late never overwrites a newer fetch.
The state also holds the hashes of the file names that carried the key,
from which fetches are counted; so a file may come in several batches, land
again or be replayed, and nothing is lost or counted twice.

Each micro-batch writes the rows of the keys it touched
(:mod:`tickerpulse.streaming.changes`).  For state beyond the executors'
memory, set ``spark.sql.streaming.stateStore.providerClass`` to Spark's
RocksDB provider.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickerpulse.operators import quotes as QT
from tickerpulse.operators import versions as V
from tickerpulse.streaming.changes import log_changes, read_latest
from tickerpulse.streaming.tables import BatchLog, fetch_order, run_available

BAR_KEYS, RECORD_KEYS = ("symbol", "date"), ("id",)


def merge_latest(records: DataFrame, keys: Sequence[str], values: Sequence[str], tie: str, table: str, checkpoint: str) -> StreamingQuery:
    """Keep the newest record per key of a stream of typed records in ``table``.

    ``records`` holds ``keys``, ``values`` (including ``fetched_at``), ``tie``
    and ``file_name``.  A record is replaced only by a newer fetch, or an
    equal one with a smaller ``tie``; ``n_fetches`` counts the distinct files
    that carried the key.
    """
    best = F.min_by(F.struct(*values), fetch_order("fetched_at", tie))
    current = records.groupBy(*keys).agg(best.alias("r"), F.collect_set(F.xxhash64("file_name")).alias("files"))
    return log_changes(current.select(*keys, "r.*", F.size("files").cast("long").alias("n_fetches")), table, checkpoint)


BAR_VALUES = ("open", "high", "low", "close", "volume", "fetched_at")


def _clean_bars(files: DataFrame) -> DataFrame:
    return (
        QT.bars_with_fetch(files)
        .withColumn("symbol", F.upper(F.trim("symbol")))
        .filter(F.col("symbol").isNotNull() & F.col("date").isNotNull())
    )


def merge_bars_stream(
    spark: SparkSession, source: DataFrame, table: str, quarantine: str, checkpoint: str
) -> StreamingQuery:
    """Upsert bars of arriving quote files (file_id, file_name, body) into a current-bar table.

    Malformed and missing-series files go to ``quarantine`` with their status.
    """
    rejects = QT.quote_rejects(source).writeStream.format("parquet").option("path", quarantine)
    run_available(rejects, f"{checkpoint}/quarantine")
    return merge_latest(_clean_bars(source), BAR_KEYS, [*BAR_VALUES, "file_id"], "file_id", table, f"{checkpoint}/bars")


TWEET_VALUES = ("text", "author_id", "created_ts", "retweets", "likes", "lang", "is_retweet", "fetched_at")
POST_VALUES = ("title", "author", "score", "comments", "created_ts", "url", "selftext", "subreddit", "fetched_at")


def merge_tweets_stream(spark: SparkSession, source: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Upsert arriving raw tweet records into a current-tweet table keyed by id."""
    return merge_latest(V.tweet_versions(source), RECORD_KEYS, TWEET_VALUES, "file_name", table, checkpoint)


def merge_posts_stream(spark: SparkSession, source: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Upsert arriving raw post records into a current-post table keyed by id."""
    return merge_latest(V.post_versions(source), RECORD_KEYS, POST_VALUES, "file_name", table, checkpoint)


def read_current(spark: SparkSession, table: str, columns: Sequence[str]) -> DataFrame | None:
    """The current rows of a merged table."""
    df = read_latest(spark, table, BAR_KEYS if "date" in columns else RECORD_KEYS)
    return None if df is None else df.select(*columns)


def post_threshold_alerts(
    spark: SparkSession,
    source: DataFrame,
    table: str,
    checkpoint: str,
    score_above: int = 1000,
    comments_above: int = 100,
) -> StreamingQuery:
    """Keep, per post, the earliest fetched record that passed the engagement thresholds.

    A later-arriving but earlier-fetched passing record replaces the stored
    alert, so the table converges to the first crossing whatever the
    arrival order; replays and restarts add nothing twice.
    """
    passed = V.post_versions(source).filter((F.col("score") > score_above) | (F.col("comments") > comments_above))
    cols = ("subreddit", "score", "comments", "fetched_at", "file_name")
    first = passed.groupBy("id").agg(F.min_by(F.struct(*cols), F.struct("fetched_at", "file_name")).alias("r"))
    return log_changes(first.select("id", "r.*"), table, checkpoint)


def read_alerts(spark: SparkSession, table: str) -> DataFrame | None:
    """The alerts raised so far, one per post."""
    df = read_latest(spark, table, RECORD_KEYS)
    if df is None:
        return None
    return df.select("id", "subreddit", F.col("fetched_at").alias("alert_fetched_at"), "score", "comments")


def dedup_first_seen(
    spark: SparkSession,
    source: DataFrame,
    columns: Sequence[str],
    target: str,
    checkpoint: str,
    arrived_at: str = "arrived_at",
) -> StreamingQuery:
    """Pass each id downstream once, with the record of its earliest-arriving file.

    Every micro-batch is first reduced to one record per id, the earliest
    arrival (ties by file name).  The reduced batches then pass, one at a
    time, through a stream that drops ids seen before; its state holds ids
    only.  A replayed batch finds its reduced form already written and is not
    reduced again, so ``target``, an append-only Parquet table, gets every id
    exactly once.
    """
    firsts = BatchLog(spark, f"{checkpoint}/firsts")
    order = F.struct(F.col(arrived_at).isNull(), F.col(arrived_at), F.col("file_name"))

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id not in firsts.batch_ids():
            first = batch.groupBy("id").agg(F.min_by(F.struct(*columns), order).alias("r"))
            firsts.write(first.select("r.*"), batch_id)
        reduced = spark.readStream.schema(source.select(*columns).schema).parquet(firsts.path)
        new = reduced.select(*columns).dropDuplicates(["id"])
        run_available(new.writeStream.format("parquet").option("path", target), f"{checkpoint}/seen")

    return run_available(source.writeStream.foreachBatch(write), f"{checkpoint}/source")


def validate_quote_stream(
    spark: SparkSession, source: DataFrame, target: str, checkpoint: str
) -> StreamingQuery:
    """Classify arriving quote responses and route them.

    Writes ``<target>/status`` (file_id, file_name, status, symbol, entries),
    ``<target>/quarantine`` (malformed and missing-series bodies) and
    ``<target>/raw`` (ok bodies, forwarded to the raw quote collection).
    """
    status, bad, raw = (BatchLog(spark, f"{target}/{n}") for n in ("status", "quarantine", "raw"))

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = batch.withColumn("status", QT.payload_status("body"))
        status.write(
            QT.validate_quote_payloads(batch).select("file_id", "file_name", "status", "symbol", "entries"), batch_id
        )
        bad.write(checked.filter(F.col("status") != QT.OK).select("file_id", "file_name", "status", "body"), batch_id)
        raw.write(checked.filter(F.col("status") == QT.OK).select("file_id", "file_name", "body"), batch_id)

    return run_available(source.writeStream.foreachBatch(write), checkpoint)


def source_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet folder read as a stream of newly added files."""
    return spark.readStream.schema(schema).parquet(path)
