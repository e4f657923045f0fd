"""Vector compression: every vector becomes one small code per part, its nearest codebook entry.

Vectors are scaled to integers and cut into parts.  Each part position has a
codebook, improved in rounds: parts go to their nearest entry, entries become
the mean of their parts.  The nearest entry is found by equal-average search:
the squared distance of two parts is never less than the squared gap of
their component sums over their length, so a part looks at the entries
nearest to its own sum first, on both sides, and stops as soon as that bound
is above the best distance found.

All arithmetic is on whole numbers, so codebooks do not depend on how the
rows are partitioned.  Only codebooks, whose size is a parameter, pass
through the driver.

Rows whose vector is null, empty, of another length than most vectors, or
has null or non-finite components have no code and are left out.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096

#: Sums travel as digits of this base, so they are exact whatever their size.
_DIGIT_BITS = 30
LONG_MAX = (1 << 63) - 1
#: Components below this, over the length of a vector, have distances that fit 64 bits.
_SAFE = 1 << 30
_ROWS = 4096


@dataclass(frozen=True)
class Codebooks:
    """Per part position, the codebook entries as rows of whole numbers; no books if no vector was usable."""

    books: tuple[np.ndarray, ...]
    length: int
    scale: int

    def sha256(self) -> str:
        """Digest of all components as decimal text, by part, entry and position, joined by commas."""
        numbers = (str(int(x)) for book in self.books for x in book.ravel())
        return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def _scaled(values: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * value) as 64-bit integers, or as Python integers where a distance could overflow."""
    if not values.size or np.abs(values).max() * scale < _SAFE / values.shape[1]:
        return np.floor(values * scale).astype(np.int64)
    whole = [int(x) * scale if abs(x) >= 1 << 52 else math.floor(x * scale) for x in values.ravel().tolist()]
    return np.array(whole, dtype=object).reshape(values.shape)


def _usable(batch: pa.RecordBatch, column: str, length: int, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, scaled vectors) of the usable rows, a few thousand at a time."""
    for first in range(0, len(batch), _ROWS):
        vectors = batch.column(column).slice(first, _ROWS)
        rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(vectors), length), False))
        flat = pc.fill_null(pc.list_flatten(vectors.take(pa.array(rows))).cast(pa.float64()), math.nan)
        values = np.asarray(flat, np.float64).reshape(len(rows), length)
        finite = np.isfinite(values).all(axis=1)
        yield first + rows[finite], _scaled(values[finite], scale)


def _bounds(length: int, parts: int) -> list[tuple[int, int]]:
    return [(i * length // parts, (i + 1) * length // parts) for i in range(parts)]


def nearest_entries(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entry, squared distance) of the nearest entry of ``book`` for every row of ``points``; ties go to the lower entry."""
    if object in (points.dtype, book.dtype):
        points, book = points.astype(object), book.astype(object)
    width = points.shape[1]
    totals = book.sum(axis=1)
    order = np.argsort(totals, kind="stable")
    totals, own = totals[order], points.sum(axis=1)
    right = np.searchsorted(totals, own)
    left = right - 1
    best = np.full(len(points), -1, np.int64)
    distance = np.zeros(len(points), points.dtype)
    active = np.arange(len(points))
    while len(active):
        low, high = left[active], right[active]
        below = own[active] - totals[np.maximum(low, 0)]
        above = totals[np.minimum(high, len(book) - 1)] - own[active]
        downward = (low >= 0) & ((high >= len(book)) | (below <= above))
        gap = np.where(downward, below, above)
        open_ = (low >= 0) | (high < len(book))
        open_ &= (best[active] < 0) | (gap * gap <= distance[active] * width)
        active, downward = active[open_], downward[open_]
        entry = order[np.where(downward, left[active], right[active])]
        left[active] -= downward
        right[active] += ~downward
        away = points[active] - book[entry]
        away = (away * away).sum(axis=1)
        held, known = best[active], distance[active]
        better = (held < 0) | (away < known) | ((away == known) & (entry < held))
        best[active[better]] = entry[better]
        distance[active[better]] = away[better]
    return best, distance


def _digits(number: int) -> Iterator[tuple[int, int]]:
    """(place, digit) of a whole number; digits carry its sign."""
    sign, number, place = (-1 if number < 0 else 1), abs(number), 0
    while number:
        yield place, sign * (number & ((1 << _DIGIT_BITS) - 1))
        number >>= _DIGIT_BITS
        place += 1


def _improve(vectors: DataFrame, column: str, known: Codebooks) -> Codebooks:
    """Codebooks whose entries are the floored means of the parts nearest to them; unused entries stay."""
    bounds = _bounds(known.length, len(known.books))

    def add_up(batches):
        sums = [np.zeros(book.shape, object) for book in known.books]
        counts = [np.zeros(len(book), np.int64) for book in known.books]
        for batch in batches:
            for _, points in _usable(batch, column, known.length, known.scale):
                for p, (start, end) in enumerate(bounds):
                    own = points[:, start:end]
                    entry, _ = nearest_entries(own, known.books[p])
                    for e in np.unique(entry).tolist():
                        sums[p][e] += own[entry == e].sum(axis=0).astype(object)
                    counts[p] += np.bincount(entry, minlength=len(counts[p]))
        rows = [(p, e, -1, 0, int(n)) for p, count in enumerate(counts) for e, n in enumerate(count) if n]
        rows += [
            (p, e, i, place, digit)
            for p, total in enumerate(sums) for (e, i), number in np.ndenumerate(total) for place, digit in _digits(int(number))
        ]
        columns = [pa.array([row[c] for row in rows], pa.int64()) for c in range(5)]
        yield pa.record_batch(columns, ["part", "entry", "position", "place", "n"])

    partial = vectors.select(column).mapInArrow(add_up, "part bigint, entry bigint, position bigint, place bigint, n bigint")
    total = partial.groupBy("part", "entry", "position", "place").agg(F.sum("n").alias("n")).collect()
    counts, sums = {}, {}
    for part, entry, position, place, n in total:
        if position < 0:
            counts[part, entry] = n
        else:
            sums[part, entry, position] = sums.get((part, entry, position), 0) + (n << (_DIGIT_BITS * place))
    books = []
    for p, book in enumerate(known.books):
        new = book.astype(object)
        for e in range(len(book)):
            if (p, e) in counts:
                new[e] = [sums.get((p, e, i), 0) // counts[p, e] for i in range(book.shape[1])]
        small = all(abs(x) < _SAFE / known.length for x in new.ravel())
        books.append(new.astype(np.int64) if small else new)
    return Codebooks(tuple(books), known.length, known.scale)


def learn_codebooks(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
) -> Codebooks:
    """Codebooks of ``entries`` entries per part, learned from all usable vectors.

    They start as the parts of the vectors with the smallest ids (repeated
    ids by their vectors, null ids last).  With fewer usable vectors than
    ``entries``, of which there may be 256, the codebooks are that much smaller.
    """
    if entries > 256:
        raise ValueError("a code has one byte per part: at most 256 entries")
    named = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    whole = named.filter(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf) & ~F.isnan(x)) & (F.size("vector") > 0))
    lengths = whole.groupBy(F.size("vector").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), "length").first()
    if usual is None:
        return Codebooks((), 0, scale)
    first = whole.filter(F.size("vector") == usual["length"]).orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries)
    start = _scaled(np.array([row["vector"] for row in first.collect()], np.float64), scale)
    books = Codebooks(tuple(start[:, a:b] for a, b in _bounds(usual["length"], parts)), usual["length"], scale)
    for _ in range(rounds):
        books = _improve(named, "vector", books)
    return books


def encode(vectors: DataFrame, codebooks: Codebooks, vector_column: str = "embedding", code_column: str = "code", error_column: str = "error") -> DataFrame:
    """``vectors`` with a code in place of their vector, and its squared distance from the vector.

    The code has two hex digits per part, the number of its nearest entry.
    An error above the largest 64-bit integer is given as that integer.
    """
    kept = [c for c in vectors.columns if c != vector_column]
    bounds = _bounds(codebooks.length, len(codebooks.books))

    def code(batches):
        for batch in batches:
            for rows, points in _usable(batch, vector_column, codebooks.length, codebooks.scale) if bounds else ():
                found = [nearest_entries(points[:, a:b], book) for (a, b), book in zip(bounds, codebooks.books)]
                digits = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8).tobytes().hex()
                size = 2 * len(bounds)
                error = [min(int(e), LONG_MAX) for e in sum(d.astype(object) for _, d in found)]
                columns = [batch.column(c).take(pa.array(rows)) for c in kept]
                codes = pa.array([digits[size * i : size * i + size] for i in range(len(rows))], pa.string())
                yield pa.record_batch([*columns, codes, pa.array(error, pa.int64())], [*kept, code_column, error_column])

    kinds = dict(vectors.dtypes)
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in kept)
    return vectors.mapInArrow(code, f"{schema}{', ' if kept else ''}`{code_column}` string, `{error_column}` bigint")


def decode(codebooks: Codebooks, code: str) -> list[float]:
    """The vector that a code stands for."""
    numbers = bytes.fromhex(code)
    return [int(x) / codebooks.scale for book, e in zip(codebooks.books, numbers) for x in book[e]]
