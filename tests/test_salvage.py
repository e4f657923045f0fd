"""Saved files that a stopped writer left cut off or empty.  All records and damage here are made up for the tests."""

from __future__ import annotations

import gzip
import json
import os

import pytest
from tickerpulse.sources.collections import read_tweet_batches, scan_landing_files

RECORDS = [
    {"id": 1600000000000000001, "text": 'a } ] [ { " \\ \n é \U0001f600', "created_at": None, "metrics": {"n": [1, {"m": -2.5e3}], "x": {}}},
    {"id": "7", "text": "", "likes": True},
    {},
    {"text": "\\", "id": 3},
]


def _write(folder, name: str, content: bytes) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(content)


def _tweets(first: int, n: int) -> bytes:
    tweets = [{"id": first + i, "text": f"é {i}", "lang": "es", "public_metrics": {"retweet_count": 20, "like_count": 1}} for i in range(n)]
    return json.dumps(tweets, indent=2, ensure_ascii=False).encode()


def _damaged_folder(folder: str) -> None:
    _write(f"{folder}/1", "twitter_20240601_080000.json", _tweets(10, 2))
    _write(f"{folder}/2", "twitter_20240602_080000.json", _tweets(20, 3)[:-100])
    _write(f"{folder}/3", "twitter_20240603_080000.json", _tweets(30, 2)[: _tweets(30, 2).rindex("é".encode()) + 1])
    _write(f"{folder}/4", "twitter_20240604_080000.json", b"\n")
    _write(f"{folder}/6", "twitter_20240606_080000.json", b"")  # never opened
    _write(f"{folder}/5", "twitter_20240605_080000.json", b'[{"id": 40, "text": "t", "public_metrics": {"retweet_count": "many", "like_count": 3}}]')


def test_json_lines_leave_out_broken_lines(spark, tmp_path):
    _write(str(tmp_path), "twitter_20240601_080000.json", b'{"id": 1, "text": "a"}\n{"id": 2, "te\n{"id": 3}\n')
    assert sorted(r.id for r in read_tweet_batches(spark, str(tmp_path), multi_line=False).collect()) == ["1", "3"]


def test_compressed_files_are_unpacked(spark, tmp_path):
    _write(tmp_path, "t_1.json.gz", gzip.compress(b"[]"))
    assert [tuple(r) for r in scan_landing_files(spark, str(tmp_path), "*.json.gz").collect()] == [("t_1.json.gz", "[]")]
