"""The landed tables of a data folder, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw tables the jobs read: landing arrivals, quote bodies, social records,
# hand labels and the sentiment lexicon.
PROJECT_TABLES = (
    "landing_files",
    "quote_files",
    "raw_tweets",
    "raw_posts",
    "tweet_labels",
    "sentiment_lexicon",
)


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``.

    Parquet keeps filters and column pruning at the scan: a query that
    needs two columns of ``raw_tweets`` reads only those two.
    """
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
