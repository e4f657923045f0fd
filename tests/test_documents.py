"""Exported store documents with values written in every way.  All documents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tickerpulse.functions.documents import document_fields, field_instant, field_text, field_whole_number, parse_document
from tickerpulse.operators import documents as DO
from tickerpulse.operators.quality import conform_schema
from tickerpulse.plans import jobs
from tickerpulse import schemas as S


def _values(spark, values: list, read) -> list:
    rows = [(i, json.dumps({"x": v, "$y": 1})) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "i int, doc string").select("i", read(parse_document("doc"), "x").alias("v"))
    return [r.v for r in sorted(df.collect())]


def test_whole_numbers_however_written(spark):
    good = [5, 5.0, "5", {"$numberInt": "5"}, {"$numberLong": "5"}, {"$numberDouble": "5.0"}]
    assert _values(spark, good, field_whole_number) == [5] * len(good)
    big = 1600000000000000001
    assert _values(spark, [big, str(big), {"$numberLong": str(big)}], field_whole_number) == [big] * 3
    assert _values(spark, [None, 5.5, "x", "", True, [5], {"a": 5}, {"$numberDouble": "NaN"}], field_whole_number) == [None] * 8


def test_text_keeps_every_digit(spark):
    values = [1600000000000000001, "1600000000000000001", {"$numberLong": "1600000000000000001"}, {"$oid": "ab"}, None, {"a": 1}, []]
    assert _values(spark, values, field_text) == ["1600000000000000001"] * 3 + ["ab", None, None, None]


def test_instants_however_written(spark):
    at, milli = dt.datetime(2023, 11, 23, 9, 47, 59), dt.datetime(2023, 11, 23, 9, 47, 59, 788000)
    seconds = int(at.replace(tzinfo=dt.timezone.utc).timestamp())
    cases = [
        ({"$date": "2023-11-23T09:47:59Z"}, at), ({"$date": "2023-11-23T09:47:59.788Z"}, milli),
        ({"$date": {"$numberLong": str(1000 * seconds + 788)}}, milli), ({"$date": 1000 * seconds}, at),
        ("2023-11-23 09:47:59+00:00", at), ("2023-11-23T09:47:59.788Z", milli), (seconds, at), (seconds + 0.9, at),
        ({"$numberDouble": f"{seconds}.9"}, at), ({"$numberInt": str(seconds)}, at),
        (str(seconds), None), ("N/A", None), (None, None), ({"$date": "soon"}, None),
    ]
    assert _values(spark, [v for v, _ in cases], field_instant) == [t for _, t in cases]


def test_fields_of_nested_documents():
    doc = {
        "_id": {"$oid": "a"}, "a": {}, "A": [], "n": {"$numberLong": "5"}, "t": "5", "d": {"$date": {"$numberLong": "1"}}, "b": True, "z": None,
        "m": [{"w": 1}, {"w": "x"}, [2.5]], "o": {"$numberInt": "1", "more": 1},
    }
    assert document_fields(doc) == {
        ("_id", "id"), ("a", "object"), ("A", "list"), ("n", "number"), ("t", "text"), ("d", "date"), ("b", "boolean"), ("z", "null"),
        ("m", "list"), ("m[]", "object"), ("m[]", "list"), ("m[].w", "number"), ("m[].w", "text"), ("m[][]", "number"),
        ("o", "object"), ("o.$numberInt", "text"), ("o.more", "number"),
    }


LINES = [
    (1, "twitter", '{"_id": {"$oid": "a"}, "id": 7, "text": "t", "geo": {"country": "PE"}}'), (2, "reddit", '{"id": "b", "title": "x"}\n'),
    (3, "reddit", '["id"]'), (4, "twitter", '{"id": 1'), (5, "twitter", '{"id": 1} {"id": 2}'), (6, "twitter", ""), (7, "other", "{}"),
]


def test_import_keeps_unknown_fields_and_rejects_other_lines(spark, tmp_path):
    lines, store = spark.createDataFrame(LINES, "line_id bigint, collection string, doc string"), str(tmp_path / "store")
    for _ in range(2):
        jobs.import_document_store(spark, lines, store)
    tweets = spark.read.parquet(f"{store}/twitter").select("id", F.variant_get("record", "$.geo.country", "string").alias("country"))
    assert [tuple(r) for r in tweets.collect()] == [("7", "PE")]
    assert sorted(r.line_id for r in spark.read.parquet(f"{store}/quarantine").collect()) == [3, 4, 5, 6]
    raw = spark.read.parquet(f"{store}/raw")
    assert sorted(r.line_id for r in raw.collect()) == [1, 2, 7]
    # The declared tweet schema reads records that were stored without one.
    tweet = conform_schema(raw.filter("line_id = 1"), S.RAW_TWEET, record="record").first()
    assert (tweet.id, tweet.text, tweet.lang, tweet.line_id) == ("7", "t", None, 1)
    catalogue = {tuple(r) for r in DO.field_catalogue(raw).collect()}
    assert ("twitter", "geo.country", "text", 1) in catalogue and len(catalogue) == 7
