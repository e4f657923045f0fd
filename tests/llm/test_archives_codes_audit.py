"""Page archives, vector codes and the filter audit against plain versions, on small tables built here."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import math
import random
import re
from itertools import permutations

import numpy as np
import pytest

from tickerpulse.llm import filter_audit as FA
from tickerpulse.llm import queries as LQ
from tickerpulse.llm import vector_codes as VC
from tickerpulse.llm import warc_files as WF

NOW = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
VECTORS = "vec_id long, embedding array<float>, label int, code int, error string, id int, vector string"
DOCS = "doc_id long, text string, source string, id int, hash int, part int, failures int, n int"
LABELS = "doc_id long, quality int, toxic int, id int"
PAGES = "page_id long, url string, html string, id int, digest int, file string, payload int"


# --- vector codes ---------------------------------------------------------------------------


def plain_codes(rows: list[tuple]) -> tuple[dict, str]:
    """(id -> (code, error), digest of the codebooks) by comparing every part with every entry."""
    kept = {}
    for i, vector, *_ in rows:
        if vector and len(vector) == 16 and all(x is not None and math.isfinite(x) for x in vector):
            kept[i] = [math.floor(4096 * float(np.float32(x))) for x in vector]
    cut = {i: [v[2 * p : 2 * p + 2] for p in range(8)] for i, v in kept.items()}
    books = [[cut[i][p] for i in sorted(cut)[:16]] for p in range(8)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(6):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for parts in cut.values():
                members[nearest(parts[p], book)[1]].append(parts[p])
            books[p] = [[sum(x) // len(m) for x in zip(*m)] if m else old for m, old in zip(members, book)]
    found = {i: [nearest(part, book) for part, book in zip(parts, books)] for i, parts in cut.items()}
    codes = {i: ("".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for i, f in found.items()}
    return codes, hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()


def vector_rows(seed: int, scale: float = 1.0) -> list[tuple]:
    rng = random.Random(seed)
    rows = [(3 * i, [round(rng.gauss(0, scale), rng.choice((1, 6))) for _ in range(16)], rng.choice((1, 2, None))) for i in range(150)]
    rows += [(1000 + i, rows[5][1], 7) for i in range(40)]  # repeated vectors
    rows += [(1, None, 1), (2, [], 1), (4, [None] * 16, 1), (5, [math.nan] * 16, 1), (7, [math.inf] + [0.0] * 15, 1), (8, [1.0], 1)]
    return [(*row, 0, "e", 1, "v") for row in rows]


@pytest.mark.parametrize("scale", [1.0, 1e30])
def test_codes_equal_a_search_of_all_entries(spark, tmp_path, scale):
    rows = vector_rows(1, scale)
    spark.createDataFrame(rows, VECTORS).repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    want, digest = plain_codes(rows)
    got = LQ.compressed_vectors(spark, str(tmp_path)).collect()
    top = VC.LONG_MAX
    assert {r.vec_id: (r.code, r.error) for r in got} == {i: (c, min(e, top)) for i, (c, e) in want.items()}
    assert {r.codebooks_sha256 for r in got} == {digest}
    labels = {row[0]: row[2] for row in rows}
    for r in got:
        assert r.label_error == min(sum(min(e, top) for i, (_, e) in want.items() if labels[i] == labels[r.vec_id]), top)


def test_nearest_entry_keeps_ties_at_the_lower_entry():
    rng = np.random.default_rng(2)
    points, book = rng.integers(-3, 4, (2000, 3)), rng.integers(-3, 4, (16, 3))
    entry, distance = VC.nearest_entries(points, book)
    every = ((points[:, None] - book[None]) ** 2).sum(axis=2)
    assert (entry == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_codes_without_usable_vectors_and_round_trip(spark):
    bad = spark.createDataFrame([r for r in vector_rows(3) if r[0] in (1, 2, 4)], VECTORS)
    for table in (bad, bad.filter("false")):
        assert VC.encode(table.select("vec_id", "embedding"), VC.learn_codebooks(table)).collect() == []
    few = spark.createDataFrame([(i, [i / 4 + j for j in range(9)]) for i in range(5)], "vec_id long, embedding array<double>")
    books = VC.learn_codebooks(few)
    assert {r.vec_id: VC.decode(books, r.code) for r in VC.encode(few, books).collect()} == {r[0]: r[1] for r in few.collect()}


# --- filter audit ----------------------------------------------------------------------------


def plain_audit(docs: list[tuple], labels: dict) -> set:
    docs = [(i, text or "", source or "") for i, text, source, *_ in docs]
    failed = []
    for i, text, source in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        f = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": i is not None and any(t == text and j is not None and j < i for j, t, _ in docs),
        }
        failed.append((source, i, {x for x, bad in f.items() if bad}))
    rows = []
    for part in {source for _, _, source in docs}:
        mine = [(i, f) for source, i, f in failed if source == part]
        totals = dict.fromkeys("ABCDE", 0)
        found = []
        for order in permutations("ABCDE"):
            left = mine
            for step, x in enumerate(order, 1):
                gone = [(i, f) for i, f in left if x in f]
                left = [(i, f) for i, f in left if x not in f]
                totals[x] += len(gone)
                found.append((
                    "".join(order), step, len(left), len(gone), sum(x in f for _, f in mine) - len(gone), sum(f == {x} for _, f in mine),
                    sum(labels.get(i, (0, 0))[0] == 1 for i, _ in gone), sum(labels.get(i, (0, 0))[1] == 1 for i, _ in gone),
                ))
        rows += [(part, *row, totals[row[0][row[1] - 1]]) for row in found]
    return set(rows)


def test_audit_equals_filters_run_one_by_one(spark, tmp_path):
    rng = random.Random(4)
    pool = [" ".join(rng.choice(["a", "b", "Big", "x#y", "é", *map(str, range(k))]) for _ in range(rng.choice((3, 199, 200, 260)))) for k in range(1, 400, 9)]
    pool += ["", " \t\n", "AB" + "c" * 98, "ABC" + "c" * 97, "　".join(["w"] * 200), "word " * 70_000]
    docs = [(i, rng.choice([None, *pool]), rng.choice([None, "", "s1", "s2"]), 1, 2, 3, 4, 5) for i in range(160)]
    docs.append((None, pool[0], "s1", 1, 2, 3, 4, 5))
    labels = {i: (rng.choice((0, 1, None)), rng.choice((0, 1, None))) for i in range(0, 200, 2)}
    spark.createDataFrame(docs, DOCS).repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, *v, 1) for i, v in labels.items()], LABELS).write.parquet(str(tmp_path / "labels.parquet"))
    got = [tuple(r) for r in LQ.filter_order_audit(spark, str(tmp_path)).collect()]
    assert len(got) == 3 * 600 and set(got) == plain_audit(docs, labels)


def test_audit_of_repeated_rows_and_of_nothing(spark):
    rows = [(1, "same", "s", 1, 2, 3, 4, 5), (1, "same", "s", 1, 2, 3, 4, 5), (2, "same", "s", 1, 2, 3, 4, 5)]
    docs, labels = spark.createDataFrame(rows, DOCS), spark.createDataFrame([(1, 1, 0, 1), (1, 0, 1, 1)], LABELS)
    counts = {r.failures: (r.documents, r.good, r.toxic) for r in FA.failure_counts(docs, labels).collect()}
    assert counts == {1: (2, 2, 2), 17: (1, 0, 0)}
    assert FA.filter_audit(docs.filter("false"), labels).collect() == []


# --- archives --------------------------------------------------------------------------------


def page_rows() -> list[tuple]:
    rng = random.Random(5)
    bodies = ["<p>" + "".join(rng.choice("abc é漢\r\n") for _ in range(rng.choice((5, 3000)))) + "</p>" for _ in range(30)]
    bodies += [None, "", "\r\n\r\n", "x" * 3_000_000]
    return [(i, rng.choice([None, "http://h/a b\r\nX: y", f"http://h/{i}"]), rng.choice(bodies), 1, 2, "f", 3) for i in range(120)]


def test_archives_read_back_what_was_written(spark, tmp_path):
    rows = page_rows()
    spark.createDataFrame(rows, PAGES).repartition(4).write.parquet(str(tmp_path / "pages.parquet"))
    payloads = {row[0]: (row[2] or "").encode() for row in rows}
    largest = {p: i for i, p in sorted(payloads.items())}
    want = {
        i: (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if largest[p] == i else "revisit", None if largest[p] == i else largest[p])
        for i, p in payloads.items()
    }
    got = LQ.archived_pages(spark, str(tmp_path)).collect()
    assert len(got) == len(rows) and {r[0]: tuple(r)[1:] for r in got} == want


def test_selected_records_and_payloads_of_revisits(spark, tmp_path):
    rows = page_rows()
    index = WF.write_archives(spark.createDataFrame(rows, PAGES).repartition(3), str(tmp_path / "new" / "archives"), NOW)
    assert {r.page_id: r.url for r in index.collect()} == {row[0]: row[1] for row in rows}
    wanted = WF.payload_places(index).filter("page_id % 7 = 0")
    read = {r.digest: r.payload for r in WF.read_records(wanted.dropDuplicates(["digest"])).collect()}
    payloads = {row[0]: (row[2] or "").encode() for row in rows}
    assert {r.page_id: bytes(read[r.digest]) for r in wanted.collect()} == {i: p for i, p in payloads.items() if i % 7 == 0}


def test_archives_of_nothing_of_null_ids_and_of_small_payloads(spark, tmp_path):
    pages = spark.createDataFrame([(None, None, None, 1, 2, "f", 3), (4, "u", "", 1, 2, "f", 3), (4, "u", "", 1, 2, "f", 3)], PAGES)
    assert WF.read_records(WF.write_archives(pages.filter("false"), str(tmp_path / "a"), NOW)).collect() == []
    kinds = sorted((str(r.page), r.record_type) for r in WF.read_records(WF.write_archives(pages, str(tmp_path / "b"), NOW)).collect())
    assert kinds == [("4", "response"), ("4", "response"), ("None", "revisit")]
    stored = WF.write_archives(pages, str(tmp_path / "c"), NOW, min_revisit_bytes=1)
    assert {r.record_type for r in stored.collect()} == {"response"}


def test_neighbouring_ranges_are_read_together():
    gap, most = WF.MAX_GAP, WF.READ_BYTES
    places = [("a", 0, 10), ("a", 10, 5), ("a", 15 + gap, 5), ("a", 21 + 2 * gap, 5), ("b", 0, 5), ("b", 5, most), ("b", 5 + most, 1)]
    reads = [(file, start, end, len(held)) for file, start, end, held in WF.coalesce_ranges(places)]
    assert reads == [("a", 0, 20 + gap, 3), ("a", 21 + 2 * gap, 26 + 2 * gap, 1), ("b", 0, 5, 1), ("b", 5, 5 + most, 1), ("b", 5 + most, 6 + most, 1)]


def test_changed_payload_is_noticed():
    page = b"<p>text</p>"
    member = WF._record("1", "u", page, base64.b32encode(hashlib.sha1(b"other").digest()).decode(), None, False, "2024-05-01T00:00:00Z")
    with pytest.raises(ValueError):
        WF.parse_record(member)
