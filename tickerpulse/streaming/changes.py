"""Keyed results of streams, kept as a log of changed rows.

A streaming aggregation holds the current row of every key in its state
store and emits only the keys that a micro-batch touched.  Those rows are
all that is written: what a batch costs follows what it changes, not the
size of the table.  Readers take the newest row of every key.

Rows of a batch are written under its id, so a replayed batch replaces what
it wrote before.  :func:`compact` folds the log into a base from time to
time, so that reading does not slow down as changes pile up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerpulse.streaming.tables import BatchLog, VersionedTable, run_available


def log_changes(updates: DataFrame, location: str, checkpoint: str) -> StreamingQuery:
    """Run a streaming aggregation over everything available and log the rows that changed."""
    log = BatchLog(updates.sparkSession, f"{location}/changes")
    return run_available(updates.writeStream.outputMode("update").foreachBatch(log.write), checkpoint)


def read_latest(spark: SparkSession, location: str, keys: Sequence[str]) -> DataFrame | None:
    """The newest row of every key; None if nothing was ever logged."""
    base, log = VersionedTable(spark, f"{location}/base"), BatchLog(spark, f"{location}/changes")
    folded = base.latest_id()
    fresh = [i for i in log.batch_ids() if folded is None or i > folded]
    if not fresh:
        return base.read()
    rows = spark.read.option("basePath", log.path).parquet(*[f"{log.path}/batch_id={i}" for i in fresh])
    if folded is not None:
        rows = base.read().withColumn("batch_id", F.lit(folded)).unionByName(rows)
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_row"))
    return newest.select(*keys, "_row.*")


def compact(spark: SparkSession, location: str, keys: Sequence[str]) -> None:
    """Write the newest row of every key as the base that readers start from; changes logged later come on top."""
    ids = BatchLog(spark, f"{location}/changes").batch_ids()
    base = VersionedTable(spark, f"{location}/base")
    if ids and base.latest_id() != ids[-1]:
        base.write(read_latest(spark, location, keys), ids[-1])
