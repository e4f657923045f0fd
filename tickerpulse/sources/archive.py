"""Month-partitioned archives of raw collections and quote responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse import schemas as S
from tickerpulse.functions import fetch_stamp, parse_volume
from tickerpulse.operators.quotes import OK, extract_symbol, payload_status, unnest_daily_series


def archive_by_fetch_month(raw: DataFrame, location: str) -> None:
    """Write raw records unchanged into ``location`` partitioned by fetch ``month``.

    Dynamic partition overwrite replaces exactly the months present in this
    input and leaves the others alone, so rerunning over the same input
    leaves the archive unchanged instead of appending copies.
    """
    _replace_months(raw.withColumn("month", _fetch_month()), location, "parquet")


def _fetch_month():
    return F.trunc(F.to_date(fetch_stamp("file_name")), "month")


def _replace_months(rows: DataFrame, location: str, format: str) -> None:
    """Replace the partitions of ``location`` for every ``month`` in ``rows``.

    Rows are gathered by month for few, large files; the rebalancing splits
    a month that is too large for one task.
    """
    (
        rows.hint("rebalance", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .format(format)
        .save(location)
    )


def archive_raw_by_month(spark: SparkSession, sources: dict[str, DataFrame], root: str) -> DataFrame:
    """Archive each named raw collection under ``<root>/<name>``; rows per source and month."""
    counts = None
    for name, raw in sources.items():
        location = f"{root}/{name}"
        archive_by_fetch_month(raw, location)
        c = spark.read.parquet(location).groupBy("month").agg(F.count(F.lit(1)).alias("rows"))
        c = c.select(F.lit(name).alias("source"), F.col("month").cast("date").alias("month"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def archive_quote_snapshots(files: DataFrame, location: str) -> None:
    """Pack valid quote responses into JSON Lines, partitioned by fetch ``month``.

    A line holds ``file_id``, ``file_name`` and the response as ``snapshot``,
    its keys and values as they were written: a line break in valid JSON
    stands between values only, so replacing it changes none.  The months
    present in ``files`` are replaced and must be whole; others stay.
    """
    response = F.regexp_replace("body", r"[\r\n]+", " ")
    source = F.to_json(F.struct("file_id", "file_name"))
    line = F.concat(F.regexp_replace(source, r"\}$", ""), F.lit(',"snapshot":'), response, F.lit("}"))
    valid = files.filter(payload_status("body") == OK)
    _replace_months(valid.select(_fetch_month().alias("month"), line.alias("value")), location, "text")


def read_quote_archive(spark: SparkSession, location: str) -> DataFrame:
    """Archived responses with ``file_id``, ``file_name``, ``month`` and the decoded ``snapshot``."""
    schema = T.StructType(
        [
            T.StructField("file_id", T.LongType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("snapshot", S.QUOTE_SNAPSHOT),
            T.StructField("month", T.DateType()),
        ]
    )
    return spark.read.schema(schema).json(location)


def quote_archive_summary(archive: DataFrame) -> DataFrame:
    """Per month of a quote archive: responses, distinct symbols, series entries and total volume."""
    files = archive.transform(extract_symbol).groupBy("month").agg(
        F.count(F.lit(1)).alias("snapshots"), F.count_distinct(F.upper(F.trim("symbol"))).alias("symbols")
    )
    entries = unnest_daily_series(archive.select("month", "snapshot")).groupBy("month").agg(
        F.count(F.lit(1)).alias("entries"), F.sum(parse_volume(F.col("bar")["5. volume"])).alias("total_volume")
    )
    return files.join(entries, files["month"].eqNullSafe(entries["month"]), "left").select(
        files["month"], "snapshots", "symbols", F.coalesce("entries", F.lit(0)).alias("entries"), "total_volume"
    )
