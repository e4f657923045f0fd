"""Landing folders and raw/processed collections.

Landing files are the API responses as saved: one indented JSON value per
file.  Multi-line JSON cannot be split inside a file, so read parallelism
comes from the number of files, which grows with the data.  Readers always
declare a schema; inference would cost a full extra pass and type the same
field differently from file to file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerpulse import schemas as S
from tickerpulse.functions import fetch_stamp, subreddit_from_file_name
from tickerpulse.operators.quotes import decode_snapshots, payload_status
from tickerpulse.operators.salvage import damaged_files, file_records


def scan_collection(
    spark: SparkSession,
    location: str,
    format: str = "parquet",
    schema: StructType | None = None,
    **options: str,
) -> DataFrame:
    """Read a whole raw or processed collection; infer the schema only if none is given."""
    reader = spark.read.format(format).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(location)


def scan_landing_files(spark: SparkSession, path: str, glob: str = "*.json") -> DataFrame:
    """One row per landed file whose name matches ``glob``: ``file_name`` and ``body``.

    Subfolders are searched, and names that do not match (``.txt``,
    ``.json.tmp``, ``.log``) are never opened.  Spark also passes over files
    without a single byte; they hold no record, and an account of arrivals
    still shows them.

    Plain ``.json`` files are read as bytes: the text source looks for a
    decompressor for every file, which takes longer than reading a small one.
    """
    reader = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", True)
    if glob.endswith(".json"):
        files, text = reader.format("binaryFile").load(path), F.col("content").cast("string")
    else:
        files, text = reader.text(path, wholetext=True), F.col("value")
    return files.select(F.col("_metadata.file_name").alias("file_name"), text.alias("body"))


def read_quote_snapshots(spark: SparkSession, path: str, glob: str = "*.json") -> DataFrame:
    """Decoded daily-series responses, one row per valid file.

    Columns: ``file_name``, ``fetched_at`` and ``snapshot`` (metadata plus
    the date-keyed series as a map).  Invalid bodies are left out; see
    :func:`quote_landing_rejects` for them.
    """
    files = scan_landing_files(spark, path, glob)
    return decode_snapshots(files).withColumn("fetched_at", fetch_stamp("file_name"))


def quote_landing_rejects(spark: SparkSession, path: str, glob: str = "*.json") -> DataFrame:
    """Landed quote files that are not a usable response, with their status."""
    files = scan_landing_files(spark, path, glob)
    return files.select("file_name", payload_status("body").alias("status")).filter(F.col("status") != "ok")


def _json_batches(
    spark: SparkSession,
    path: str,
    schema: StructType,
    multi_line: bool,
    with_file: bool,
    glob: str,
) -> DataFrame:
    if multi_line:
        df = file_records(scan_landing_files(spark, path, glob), schema)
    else:
        reader = spark.read.schema(schema).option("pathGlobFilter", glob).option("recursiveFileLookup", True)
        df = reader.option("mode", "DROPMALFORMED").json(path).withColumn("file_name", F.col("_metadata.file_name"))
    df = df.select(*schema.fieldNames(), "file_name")
    return df.withColumn("fetched_at", fetch_stamp("file_name")) if with_file else df.drop("file_name")


def batch_landing_rejects(spark: SparkSession, path: str, glob: str = "*.json") -> DataFrame:
    """Tweet and forum files that are not one whole JSON array, with the reason and how many records they still gave."""
    return damaged_files(scan_landing_files(spark, path, glob)).drop("body")


def read_tweet_batches(
    spark: SparkSession,
    path: str,
    multi_line: bool = True,
    with_file: bool = False,
    default_lang: str | None = None,
    glob: str = "*.json",
) -> DataFrame:
    """Tweet search files (a JSON array each) to one row per tweet.

    A file holding ``[]`` gives no rows, a file that was cut off its whole
    records; see :func:`batch_landing_rejects`.  Ids stay text, so 19-digit
    ids keep every digit.  ``default_lang`` fills a missing language.
    Without ``multi_line``, files hold one record per line, and lines that
    are no record are left out.
    """
    df = _json_batches(spark, path, S.RAW_TWEET, multi_line, with_file, glob)
    if default_lang is not None:
        df = df.withColumn("lang", F.coalesce(F.col("lang"), F.lit(default_lang)))
    return df


def read_post_batches(
    spark: SparkSession,
    path: str,
    multi_line: bool = True,
    with_file: bool = False,
    glob: str = "*.json",
) -> DataFrame:
    """Forum listing files (a JSON array each) to one row per post.

    A missing ``subreddit`` is taken from the file name
    (``<subreddit>_posts_<stamp>.json``).  Damaged files and ``multi_line``
    are as in :func:`read_tweet_batches`.
    """
    df = _json_batches(spark, path, S.RAW_POST, multi_line, True, glob)
    df = df.withColumn("subreddit", F.coalesce(F.col("subreddit"), subreddit_from_file_name("file_name")))
    if not with_file:
        df = df.drop("file_name", "fetched_at")
    return df


def append_collection(df: DataFrame, location: str, format: str = "parquet") -> None:
    """Add records to a collection, with no key or duplicate check."""
    df.write.mode("append").format(format).save(location)


def only_new(df: DataFrame, location: str, key: str, format: str = "parquet") -> DataFrame:
    """Rows of ``df`` whose ``key`` no record of the collection has; all of them while there is no collection."""
    try:
        held = scan_collection(df.sparkSession, location, format)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return df
    return df.join(held.select(key).distinct(), key, "left_anti")


def overwrite_collection(df: DataFrame, location: str, format: str = "parquet") -> None:
    """Replace a collection in full, also with an empty result."""
    df.write.mode("overwrite").format(format).save(location)


def counted(write: Callable[[DataFrame, str], None], df: DataFrame, location: str) -> int:
    """Write ``df`` with :func:`append_collection` or :func:`overwrite_collection` and return how many rows it wrote.

    The tasks that write the rows count them, so nothing is read again.
    """
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("rows")), location)
    return seen.get.get("rows", 0)


def write_json_snapshot(df: DataFrame, root: str, key: str = "snapshot", fetches: DataFrame | None = None) -> None:
    """Save each fetch as its own JSON snapshot, an array of its records with nulls kept.

    ``key`` names the column holding the snapshot name (for example
    ``twitter_sp500_20240101_080000.json``); each fetch lands in its own
    folder ``<root>/<key>=<name>/``, its records in the order of their
    columns.  ``fetches`` (a column ``key``) lists fetches that must have a
    snapshot whatever they found; one without results is an empty array.  A
    snapshot is one row here, as a collector's response is small.
    """
    records = F.array_sort(F.collect_list(F.struct(*[c for c in df.columns if c != key])))
    saved = df.groupBy(key).agg(F.to_json(records, {"ignoreNullFields": "false"}).alias("value"))
    if fetches is not None:
        saved = fetches.select(key).distinct().join(saved, key, "left")
    saved.select(key, F.coalesce("value", F.lit("[]")).alias("value")).write.mode("append").partitionBy(key).text(root)


def read_json_snapshots(spark: SparkSession, root: str, schema: str, with_file: bool = False) -> DataFrame:
    """The records of all snapshots under ``root``, as :func:`write_json_snapshot` saved them.

    ``with_file`` adds the name of their snapshot as ``file_name``.
    """
    arrays = spark.read.schema("value string, snapshot string").text(root)
    name = [F.col("snapshot").alias("file_name")] if with_file else []
    return arrays.select(*name, F.inline(F.from_json("value", f"array<struct<{schema}>>")))
