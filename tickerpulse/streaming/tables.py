"""Tables written from ``foreachBatch`` with exactly-once effect.

Structured Streaming replays a micro-batch whose commit did not reach the
checkpoint, with the same batch id.  Every write below is therefore keyed
by the batch id and *replaces* what that id wrote before, so a replay
leaves the table as if the batch ran once.

* :class:`VersionedTable` -- a keyed table merged per batch: batch ``n``
  reads the newest complete version older than ``n`` and writes version
  ``n`` in full.  Readers always see a complete version.
* :class:`BatchLog` -- an append-only table with one partition per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _child_ids(spark: SparkSession, path: str, prefix: str, complete: bool) -> list[int]:
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if complete and not fs.exists(status.getPath().suffix("/_SUCCESS")):
                continue
            ids.append(int(name[len(prefix):]))
    return sorted(ids)


class VersionedTable:
    """A keyed table replaced by a full new version per micro-batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _version_path(self, batch_id: int) -> str:
        return f"{self.path}/v={batch_id}"

    def latest_id(self, before: int | None = None) -> int | None:
        ids = [i for i in _child_ids(self.spark, self.path, "v=", True) if before is None or i < before]
        return ids[-1] if ids else None

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest complete version (older than ``before`` if given), or None."""
        v = self.latest_id(before)
        return None if v is None else self.spark.read.parquet(self._version_path(v))

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self._version_path(batch_id))


class BatchLog:
    """An append-only table with one ``batch_id`` partition per micro-batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def batch_ids(self) -> list[int]:
        return _child_ids(self.spark, self.path, "batch_id=", True)

    def read(self, before: int | None = None) -> DataFrame | None:
        """Rows of all complete batches (older than ``before`` if given), or None."""
        ids = [i for i in self.batch_ids() if before is None or i < before]
        if not ids:
            return None
        df = self.spark.read.option("basePath", self.path).parquet(*[f"{self.path}/batch_id={i}" for i in ids])
        return df.drop("batch_id")

    def read_batch(self, batch_id: int) -> DataFrame:
        """The rows one batch wrote."""
        return self.spark.read.parquet(f"{self.path}/batch_id={batch_id}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Settings under which folders of many small files are read; the session's own return afterwards.

    By default Spark lists such files with up to 10,000 tasks per read, and
    gives each reading task some thirty files only.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(4 * spark.sparkContext.defaultParallelism),
        "spark.sql.files.openCostInBytes": "256k",
    }
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def run_available(writer, checkpoint: str):
    """Start a writer that processes everything available, then stops."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def fetch_order(fetched_at: str = "fetched_at", tie: str = "file_name"):
    """Sort key whose minimum is the newest fetch, ties by the smallest ``tie``."""
    return F.struct(
        F.coalesce(-F.unix_micros(F.col(fetched_at)), F.lit(9223372036854775807)).alias("k"),
        F.col(tie).alias("t"),
    )
