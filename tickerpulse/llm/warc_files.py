"""Web archives (WARC 1.1) written and read through an index.

Every record is a gzip member of its own, so it can be read alone once its
place is known.  Writing therefore gives an index first: file, offset,
length, URL and digest of every record.  Readers select index rows, and the
tasks read the selected records in file order, neighbours in one read.

A file belongs to one attempt of one task and has a name of its own.  Only
the index of the attempt that succeeded is kept, so files that a lost
executor or a repeated task leaves behind are never read.

Pages with equal payloads are stored once: the one with the largest id is a
``response`` record, the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.session import materialize

RESPONSE, REVISIT = "response", "revisit"
#: Payloads below this many bytes are always stored.
MIN_REVISIT_BYTES = 0

#: A new archive file starts after this many bytes.
FILE_BYTES = 1 << 30
#: Archive bytes that one task reads, about.
TASK_BYTES = 1 << 25
#: Records at most this far apart are read together, up to so many bytes at a time.
MAX_GAP = 1 << 16
READ_BYTES = 1 << 23

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "url string, digest string, record_type string, file string, offset bigint, length bigint"
_OUT_ROWS = 256


def _record_id(page: str | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page}/{digest}')}>"


def _line_safe(text: str) -> str:
    """White space and control characters percent-encoded, so that a URL stays one header value."""
    return re.sub(r"[\s\x00-\x1f\x7f]", lambda m: quote(m[0]), text)


def _member(fields: list[tuple[str, str]], block: bytes) -> bytes:
    lines = [f"{name}: {value}\r\n" for name, value in [*fields, ("Content-Length", str(len(block)))]]
    return gzip.compress(b"WARC/1.1\r\n" + "".join(lines).encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _record(page: str | None, url: str | None, payload: bytes, digest: str, stored_by: str | None, revisit: bool, date: str) -> bytes:
    """One page as a record; a revisit has the HTTP headers only."""
    name = _record_id(page, digest)
    fields = [
        ("WARC-Type", REVISIT if revisit else RESPONSE), ("WARC-Record-ID", name), ("WARC-Date", date),
        ("WARC-Target-URI", _line_safe(url) if url else name[1:-1]), ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http;msgtype=response"),
    ]
    if page is not None:
        fields.append(("Page-ID", quote(page)))
    if revisit:
        fields += [("WARC-Profile", _PROFILE), ("WARC-Refers-To", _record_id(stored_by, digest)), ("Refers-To-Page-ID", quote(stored_by))]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return _member(fields, http if revisit else http + payload)


class _Archive:
    """The files that one attempt of a task writes."""

    def __init__(self, root: str, date: str):
        self.store, self.folder = fs.FileSystem.from_uri(root)
        self.root, self.date, self.out = root, date, None

    def add(self, member: bytes) -> tuple[str, int, int]:
        """File, offset and length of the record once written."""
        if self.out is not None and self.offset >= FILE_BYTES:
            self.close()
        if self.out is None:
            self.name, self.offset = f"{uuid.uuid4().hex}.warc.gz", 0
            self.out = self.store.open_output_stream(f"{self.folder}/{self.name}", compression=None)
            info = [("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"), ("WARC-Date", self.date),
                    ("WARC-Filename", self.name), ("Content-Type", "application/warc-fields")]
            self._write(_member(info, b"format: WARC File Format 1.1\r\n"))
        at = self.offset
        self._write(member)
        return f"{self.root}/{self.name}", at, len(member)

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.offset += len(data)

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.out = None


def _as_uri(path: str) -> str:
    return path if re.match(r"[a-z0-9]+:", path) else f"file://{path}"


def write_archives(
    pages: DataFrame, root: str, captured_at: dt.datetime, id_column: str = "page_id", url_column: str = "url",
    html_column: str = "html", min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write a record per page into new files under ``root`` and return their index.

    The index has the id column, ``url``, ``digest`` (base32 SHA-1 of the
    payload), ``record_type``, ``file``, ``offset`` and ``length``.  ``root``
    is a folder that all executors share.  A null html is an empty payload.
    If rows repeat the largest id, each of them is a response; a null id
    counts as the smallest.  An empty table writes nothing.
    """
    html = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    named = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), html.alias("payload"))
    hashed = named.withColumn("sha1", F.unhex(F.sha1("payload")))
    # Which page stores a payload is decided on narrow rows; only repeated payloads are listed.
    stored = hashed.filter(F.octet_length("payload") >= min_revisit_bytes).groupBy("sha1").agg(
        F.max("id").alias("stored_by"), F.count(F.lit(1)).alias("n")
    ).filter("n > 1").drop("n")
    ids = hashed.select("id", "sha1").distinct().join(stored, "sha1").filter("stored_by is not null and not (id <=> stored_by)")
    revisits = materialize(ids.select(F.col("id").alias("_id"), F.col("sha1").alias("_sha1"), "stored_by"), "revisits")
    same = hashed["id"].eqNullSafe(revisits["_id"]) & (hashed["sha1"] == revisits["_sha1"])
    rows = hashed.join(revisits, same, "left").select(
        "id", "url", "payload", "sha1", F.col("stored_by").cast("string").alias("stored_by"), F.col("id").cast("string").alias("page")
    )
    target = _as_uri(root).rstrip("/")
    fs_made, folder = fs.FileSystem.from_uri(target)
    fs_made.create_dir(folder, recursive=True)
    date = captured_at.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = _Archive(target, date)
        try:
            for batch in batches:
                places, digests, kinds = [], [], []
                for i in range(len(batch)):
                    page, url, payload, sha1, stored_by = (batch.column(c)[i].as_py() for c in ("page", "url", "payload", "sha1", "stored_by"))
                    digests.append(base64.b32encode(sha1).decode())
                    kinds.append(RESPONSE if stored_by is None else REVISIT)
                    places.append(archive.add(_record(page, url, payload, digests[-1], stored_by, stored_by is not None, date)))
                files, offsets, lengths = zip(*places) if places else ((), (), ())
                columns = [batch.column("id"), batch.column("url"), pa.array(digests, pa.string()), pa.array(kinds, pa.string()),
                           pa.array(files, pa.string()), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())]
                yield pa.record_batch(columns, ["id", "url", "digest", "record_type", "file", "offset", "length"])
        finally:
            archive.close()

    # Written out at once: reading the index again must not write the archives again.
    index = materialize(rows.mapInArrow(write, f"id {dict(rows.dtypes)['id']}, {_INDEX}"), "archive_index")
    return index.withColumnRenamed("id", id_column)


def payload_places(index: DataFrame) -> DataFrame:
    """The index with the file, offset and length of the record that stores each page's payload, also for revisits."""
    place = F.struct("file", "offset", "length")
    stored = index.filter(F.col("record_type") == RESPONSE).groupBy("digest").agg(F.min(place).alias("place"))
    return index.drop("file", "offset", "length").join(stored, "digest").select("*", "place.*").drop("place")


def _fields(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])


def parse_record(member: bytes) -> tuple[dict[str, str], int, bytes | None]:
    """(WARC fields, payload size, payload) of one record; the payload of a revisit is None.

    Raises an error if the payload differs from its digest.
    """
    head, rest = zlib.decompress(member, zlib.MAX_WBITS | 16).split(b"\r\n\r\n", 1)
    fields = _fields(head)
    http, payload = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    if fields["WARC-Type"] == REVISIT:
        return fields, int(_fields(http)["Content-Length"]), None
    if f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}" != fields["WARC-Payload-Digest"]:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} differs from its digest")
    return fields, len(payload), payload


def coalesce_ranges(places: Iterable[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """(file, start, end, [(offset, length)]): sorted places merged into reads of neighbouring records."""
    file, start, end, held = None, 0, 0, []
    for name, offset, length in places:
        if held and (name != file or offset > end + MAX_GAP or offset + length > start + READ_BYTES):
            yield file, start, end, held
            held = []
        if not held:
            file, start, end = name, offset, offset + length
        end = max(end, offset + length)
        held.append((offset, length))
    if held:
        yield file, start, end, held


def read_records(selected: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records at the places (file, offset, length) of ``selected`` index rows, one row each.

    Columns: ``record_id``, ``page`` and ``refers_to`` (ids as text),
    ``record_type``, ``target_uri``, ``digest``, ``payload_bytes`` and
    ``payload``, which is null for revisits and left out if not wanted.
    Tasks take ranges of places, so a large file is read by several.
    """
    places = selected.select("file", "offset", "length")
    # The number of tasks follows the bytes to read, not the few bytes of the index.
    tasks = (places.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + 1
    ordered = places.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    names = ["record_id", "page", "refers_to", "record_type", "target_uri", "digest", "payload_bytes", "payload"]
    kinds = [*[pa.string()] * 6, pa.int64(), pa.binary()]
    if not with_payload:
        names, kinds = names[:-1], kinds[:-1]

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], names)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sought = (place for b in batches for place in zip(*(b.column(c).to_pylist() for c in ("file", "offset", "length"))))
        opened, source, rows, held = None, None, [], 0
        for name, start, end, members in coalesce_ranges(sought):
            if name != opened:
                store, path = fs.FileSystem.from_uri(name)
                opened, source = name, store.open_input_file(path)
            data = memoryview(source.read_at(end - start, start))
            for offset, length in members:
                fields, size, payload = parse_record(data[offset - start : offset - start + length])
                page, refers_to = (unquote(fields[x]) if x in fields else None for x in ("Page-ID", "Refers-To-Page-ID"))
                rows.append((
                    fields["WARC-Record-ID"], page, refers_to, fields["WARC-Type"],
                    fields["WARC-Target-URI"], fields["WARC-Payload-Digest"].removeprefix("sha1:"), size, payload,
                ))
                held += size if with_payload and payload else 0
                if len(rows) >= _OUT_ROWS or held >= READ_BYTES:
                    yield pack(rows)
                    rows, held = [], 0
        yield pack(rows)

    schema = "record_id string, page string, refers_to string, record_type string, target_uri string, digest string, payload_bytes bigint"
    return ordered.mapInArrow(read, schema + (", payload binary" if with_payload else ""))
