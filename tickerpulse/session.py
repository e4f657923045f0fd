"""Session helpers: UTC time zone and shared scratch space.

Jobs that write intermediate tables or streaming checkpoints put them under
the folder named by ``spark.checkpoint.dir``, which on a cluster is shared
storage that survives the loss of an executor.  Only a local session with no
such setting gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
# Folders that materialize has written in this process and discard may remove.
_materialized: set[str] = set()


def use_utc(spark: SparkSession) -> None:
    """All timestamps in this package are UTC instants; render them as such."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``.  When unset on a local master, a
    temporary folder is created and registered, so tests and laptop runs work;
    on a cluster an unset value is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    conf_value = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not conf_value:
        try:
            conf_value = spark.conf.get(_CHECKPOINT_KEY)
        except Exception:
            conf_value = None
    if conf_value:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(conf_value)
        return conf_value.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # setCheckpointDir appends a per-application subfolder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running this job"
        )
    local = tempfile.mkdtemp(prefix="tickerpulse-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set(_CHECKPOINT_KEY, local)
    return local


def scratch_dir(spark: SparkSession, name: str) -> str:
    """The path of a new folder under the checkpoint root for one run of a job; Spark creates it on write."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"


def warehouse_dir(spark: SparkSession, name: str, base_dir: str) -> str:
    """A stable folder under the checkpoint root for a named output of the input folder ``base_dir``.

    Reruns over the same input write to the same place; other inputs have
    outputs of their own, so a result stays readable whatever runs next.
    """
    of_input = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/warehouse/{of_input}/{name}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the plan only
    once (a reliable checkpoint of an uncached plan computes it twice: once
    for the action, once for the write).  Use it before anything that reads
    its input many times, such as iterative jobs and model training.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    _materialized.add(path)
    df.write.parquet(path)
    written = spark.read.schema(df.schema).parquet(path)
    written.materialized_path = path
    return written


def discard(df: DataFrame) -> None:
    """Free the space of a table that ``materialize`` returned, once nothing reads it any more.

    Iterative jobs call this for the tables of earlier rounds, which would
    otherwise add up to many times their input.  Only folders that this
    process has written itself are removed; anything else is left alone.
    """
    path = getattr(df, "materialized_path", None)
    if path not in _materialized:
        return
    _materialized.remove(path)
    spark = df.sparkSession
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
