"""Run a named query over a folder of landed tables and write its result.

    python -m tickerpulse.plans QUERY TABLES_DIR OUTPUT_DIR [--format parquet|json|csv]
    python -m tickerpulse.plans --list

The session comes from ``spark-submit`` (or a local one); set
``spark.checkpoint.dir`` to shared storage when running on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tickerpulse.plans import queries


def available() -> dict:
    """Public query functions of :mod:`tickerpulse.plans.queries` by name."""
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == queries.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tickerpulse.plans", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=("parquet", "json", "csv"))
    if argv is None:
        argv = sys.argv[1:]
    if argv == ["--list"]:
        for name, fn in sorted(available().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    args = parser.parse_args(argv)
    fn = available().get(args.query)
    if fn is None:
        parser.error(f"unknown query {args.query!r}; see --list")
    spark = (
        SparkSession.builder.appName(f"tickerpulse-{args.query}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    fn(spark, args.tables).write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
