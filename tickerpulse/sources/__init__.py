"""Readers and writers: project tables, landing folders and collections."""

from tickerpulse.sources.collections import (
    append_collection,
    overwrite_collection,
    read_post_batches,
    read_quote_snapshots,
    read_tweet_batches,
    scan_collection,
    scan_landing_files,
    read_json_snapshots,
    write_json_snapshot,
)
from tickerpulse.sources.tables import load_table

__all__ = [
    "append_collection",
    "load_table",
    "overwrite_collection",
    "read_post_batches",
    "read_quote_snapshots",
    "read_tweet_batches",
    "scan_collection",
    "scan_landing_files",
    "read_json_snapshots",
    "write_json_snapshot",
]
