"""Documents of a schemaless store: VARIANT records, and values that carry their type in a wrapper.

Document stores export typed values as one-field objects:
``{"$numberLong": "5"}``, ``{"$date": "2024-01-01T00:00:00Z"}``.  The
functions here read a field the same way however its value is written.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse.functions.columns import parse_timestamp

#: Wrappers of whole and decimal numbers, of dates and of object ids.
NUMBERS, DATE, ID = ("$numberInt", "$numberLong", "$numberDouble"), "$date", "$oid"

_FIELDS = T.ArrayType(T.StructType([T.StructField("path", T.StringType()), T.StructField("type", T.StringType())]))


def parse_document(text: Column | str) -> Column:
    """JSON text to a VARIANT record; null unless the text is one whole JSON object."""
    text = F.col(text) if isinstance(text, str) else text
    # Text after the object goes unnoticed unless it is read as the only entry of an array.
    entries = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    first, second = (F.try_variant_get(entries, f"$[{i}]", "variant") for i in (0, 1))
    whole = second.isNull() & text.rlike(r"^\s*\{") & text.rlike(r"\}\s*$")
    return F.when(whole, first)


def _get(value: Column, name: str, kind: str = "string") -> Column:
    return F.try_variant_get(value, f"$['{name}']", kind)


def _nested(value: Column) -> Column:
    return F.schema_of_variant(value).rlike("^(OBJECT|ARRAY)")


def field_text(record: Column, name: str) -> Column:
    """The value of a field as text, every digit kept; null for lists and for objects that wrap no value."""
    value = _get(record, name, "variant")
    wrapped = [_get(value, w) for w in (*NUMBERS, ID)]
    return F.coalesce(*wrapped, F.when(~_nested(value), _get(record, name)))


def _number(text: Column) -> Column:
    return text.try_cast("decimal(38,9)")


def field_whole_number(record: Column, name: str) -> Column:
    """A whole number, also when written as 5.0 or as text; null for any other value."""
    number = _number(field_text(record, name))
    return F.when(number == F.floor(number), number.try_cast("bigint"))


def field_instant(record: Column, name: str) -> Column:
    """An instant: a wrapped date with its milliseconds, collector text, or epoch seconds without their fraction."""
    value = _get(record, name, "variant")
    date = _get(value, DATE, "variant")
    millis = F.coalesce(_get(date, "$numberLong"), F.when(F.schema_of_variant(date) != "STRING", _get(value, DATE))).try_cast("bigint")
    written = F.when(F.schema_of_variant(date) == "STRING", F.try_to_timestamp(_get(value, DATE)))
    is_text = F.schema_of_variant(value) == "STRING"
    seconds = F.when(~is_text, _number(field_text(record, name))).cast("bigint")
    return F.coalesce(
        F.timestamp_millis(millis), written, parse_timestamp(F.when(is_text, _get(record, name))), F.timestamp_seconds(seconds)
    )


def _type(value) -> str:
    if isinstance(value, dict):
        only = next(iter(value)) if len(value) == 1 else None
        return "number" if only in NUMBERS else {DATE: "date", ID: "id"}.get(only, "object")
    if isinstance(value, bool):
        return "boolean"
    return {list: "list", str: "text", type(None): "null"}.get(type(value), "number")


def document_fields(document: dict) -> set[tuple[str, str]]:
    """(path, type) of every field in a document, those of nested objects and list elements included."""
    found, open_ = set(), [(name, value) for name, value in document.items()]
    while open_:
        path, value = open_.pop()
        kind = _type(value)
        found.add((path, kind))
        if kind == "object":
            open_ += [(f"{path}.{name}", inner) for name, inner in value.items()]
        elif kind == "list":
            open_ += [(f"{path}[]", inner) for inner in value]
    return found


@F.arrow_udf(_FIELDS)
def _fields(records: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("path", pa.string()), ("type", pa.string())]))
    found = (None if text is None else document_fields(json.loads(text)) for text in records.to_pylist())
    return pa.array([None if f is None else [{"path": p, "type": t} for p, t in f] for f in found], kind)


def record_fields(record: Column | str) -> Column:
    """array<struct<path, type>>: every field of a VARIANT record once per type that it has there."""
    return _fields(F.to_json(F.col(record) if isinstance(record, str) else record))
