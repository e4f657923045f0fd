"""Landing-folder accounting: arrivals, re-landed files, lags and batch sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions import fetch_stamp, parse_timestamp



def _is_json():
    return F.col("file_name").endswith(".json")


def relanded_files(landing: DataFrame) -> DataFrame:
    """Files (folder and exact name) that arrived more than once."""
    return (
        landing.groupBy("folder", "file_name")
        .agg(
            F.count(F.lit(1)).alias("arrivals"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .filter(F.col("arrivals") >= 2)
    )


def landing_inventory(landing: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per folder and UTC arrival date: data files, junk, late files and repeats.

    A repeat is an arrival whose (folder, name) arrived earlier (earlier
    time, or same time and smaller id).  The window is per file name, so
    its groups hold one row per arrival of one file.
    """
    first = Window.partitionBy("folder", "file_name").orderBy("arrived_at", "file_id")
    late = _is_json() & (
        (F.unix_micros("arrived_at") - F.unix_micros(fetch_stamp("file_name")))
        > F.lit(late_after_hours * 3600 * 1_000_000)
    )
    marked = landing.withColumn("_repeat", F.row_number().over(first) > 1)
    return marked.groupBy("folder", F.to_date("arrived_at").alias("arrival_date")).agg(
        F.count_if(_is_json()).alias("json_files"),
        F.count_if(~_is_json()).alias("junk_files"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_files"),
        F.count_if("_repeat").alias("repeat_arrivals"),
    )


def landing_lag_stats(landing: DataFrame) -> DataFrame:
    """Fetch-to-arrival delay per folder in whole seconds, with exact percentiles.

    Lags are first counted per distinct (folder, lag) value, map-side, so
    the running totals that find the nearest-rank percentiles scan distinct
    lag values rather than every file.
    """
    lags = landing.filter(_is_json()).select(
        "folder",
        (F.unix_seconds("arrived_at") - F.unix_seconds(fetch_stamp("file_name"))).alias("lag"),
    ).filter(F.col("lag").isNotNull())
    counts = lags.groupBy("folder", "lag").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("folder").orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("cum", F.sum("c").over(w)).withColumn(
        "n", F.sum("c").over(Window.partitionBy("folder"))
    )
    return cum.groupBy("folder").agg(
        F.first("n").alias("files"),
        F.min("lag").alias("min_lag"),
        F.min(F.when(F.col("cum") >= 0.5 * F.col("n"), F.col("lag"))).alias("p50_lag"),
        F.min(F.when(F.col("cum") >= 0.99 * F.col("n"), F.col("lag"))).alias("p99_lag"),
        F.max("lag").alias("max_lag"),
        (F.sum(F.col("lag") * F.col("c")) / F.sum("c")).alias("mean_lag"),
    )


def count_batch_records(landing: DataFrame, raw_tweets: DataFrame, raw_posts: DataFrame) -> DataFrame:
    """Records per saved social batch file, empty files included.

    Raw rows are counted per file name first (a small table), then joined to
    the distinct landed names; every arrival of a name carries the same
    records, so the count is divided by the arrivals.
    """
    files = (
        landing.filter(F.col("folder").isin("twitter", "reddit") & _is_json())
        .groupBy("folder", "file_name")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    per_file = raw_tweets.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "folder", F.lit("twitter")
    ).unionByName(
        raw_posts.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows")).withColumn("folder", F.lit("reddit"))
    )
    return files.join(per_file, ["folder", "file_name"], "left").select(
        "folder",
        "file_name",
        "arrivals",
        (F.coalesce(F.col("rows"), F.lit(0)) / F.col("arrivals")).cast("long").alias("records"),
    )


def late_tweets_report(raw_tweets: DataFrame, days: int = 7) -> DataFrame:
    """Tweets first collected more than ``days`` after they were written."""
    typed = raw_tweets.select(
        "id",
        parse_timestamp("created_at").alias("created_ts"),
        fetch_stamp("file_name").alias("fetched_at"),
        "file_name",
    ).filter(F.col("fetched_at").isNotNull())
    first = typed.groupBy("id").agg(
        F.min_by(F.struct("fetched_at", "created_ts"), F.struct("fetched_at", "file_name")).alias("f")
    )
    delay = F.unix_micros("first_fetched_at") - F.unix_micros("created_ts")
    return (
        first.select("id", F.col("f.created_ts").alias("created_ts"), F.col("f.fetched_at").alias("first_fetched_at"))
        .filter(F.col("created_ts").isNotNull() & (delay > F.lit(days * 86400 * 1_000_000)))
        .withColumn("delay_hours", delay / F.lit(3600.0 * 1_000_000))
    )
