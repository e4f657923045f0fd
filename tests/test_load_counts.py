"""Every load tells how many rows it wrote and set aside, without reading them again."""

from __future__ import annotations

import json
from tickerpulse.plans import jobs
from tickerpulse.session import scratch_dir
from tickerpulse.sources.collections import counted, overwrite_collection


def test_jobs_count_what_they_write(spark, odd):
    runs = {"quote_files": jobs.run_quotes_job, "raw_tweets": jobs.run_tweets_job, "raw_posts": jobs.run_posts_job}
    for table, run in runs.items():
        result = run(spark, spark.read.parquet(f"{odd}/{table}.parquet"), scratch_dir(spark, "counts"))
        assert result.written == spark.read.parquet(result.output).count() > 0
        assert result.rejected == spark.read.parquet(result.quarantine).count() > 0


def test_imports_count_what_they_add(spark, odd):
    files, lines = (spark.read.parquet(f"{odd}/{name}.parquet") for name in ("collector_files", "store_export"))
    store = scratch_dir(spark, "counts")
    added = jobs.load_collector_files(files, store)
    assert added == {name: spark.read.parquet(f"{store}/{name}").count() for name in ("twitter", "reddit", "quarantine")}
    assert set(jobs.load_collector_files(files.filter("folder = 'twitter'"), store).values()) == {0}
    store = scratch_dir(spark, "counts")
    rows = jobs.import_document_store(spark, lines, store)
    assert rows == {name: spark.read.parquet(f"{store}/{name}").count() for name in ("raw", "quarantine", "twitter", "reddit")}


def test_empty_table_counts_zero(spark):
    for empty in (spark.range(0), spark.createDataFrame([], "id long"), spark.range(5).filter("false")):
        assert counted(overwrite_collection, empty, scratch_dir(spark, "counts")) == 0
