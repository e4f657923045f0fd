"""Document fingerprints by winnowing.

Every run of ``gram`` bytes of the normalised text is hashed; in every
window of ``window`` consecutive hashes the least is kept, the rightmost one
on ties.  Two texts that share a run of at least ``window + gram - 1``
normalised bytes are sure to keep a common hash, and the positions of the
kept hashes tell where.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.arrays import BYTE_VALUE, IS_SPACE, MULTIPLIER, list_array, lower_ascii, ranges, scramble, text_slices

GRAM = 8
WINDOW = 24

#: Kept hashes with their positions in the text, in text order, and the hashes as one string of hex digits.
MARKS = "struct<hashes: array<bigint>, positions: array<int>, digest: string>"


#: Rows that are marked and handed on together.
_ROWS = 256


def _gram_hashes(values: np.ndarray, gram: int) -> np.ndarray:
    """A polynomial hash of every run of ``gram`` values."""
    out = values[: len(values) - gram + 1].copy()
    for i in range(1, gram):
        out *= MULTIPLIER
        out += values[i : len(values) - gram + 1 + i]
    return scramble(out)


def _window_minima(keys: np.ndarray, window: int) -> np.ndarray:
    """The least key of the ``window`` keys from every place on."""
    width = 1
    while width < window:
        step = min(width, window - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width += step
    return keys


def winnow(data: np.ndarray, offsets: np.ndarray, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, positions, marks per text) of the texts that lie in ``data`` between ``offsets``.

    A-Z count as a-z and white space is skipped.  Positions count characters
    of the text as given.  A text with fewer than ``gram`` bytes left has one
    mark; one with none has no marks.
    """
    places = np.flatnonzero(~IS_SPACE[data])
    sizes = np.diff(np.searchsorted(places, offsets))
    # Texts are laid out with a gap between them that no window of one text reaches across.
    starts = np.cumsum(sizes + gram + window) - sizes - gram - window
    values = np.zeros(int(sizes.sum()) + (gram + window) * (len(sizes) + 1), np.uint64)
    values[ranges(starts, sizes)] = BYTE_VALUE[lower_ascii(data[places])]
    hashes = _gram_hashes(values, gram)
    grams = np.where(sizes, np.maximum(sizes - gram + 1, 1), 0)
    own = ranges(starts, grams)
    # Hashes are ordered by their upper half; the lower half holds the place, counted backwards,
    # so one running minimum settles both the order and the ties.
    low = np.uint64(0xFFFFFFFF)
    keys = np.full(len(hashes), np.iinfo(np.uint64).max, np.uint64)
    keys[own] = (hashes[own] & ~low) | (low - own.astype(np.uint64))
    least = _window_minima(keys, window)[ranges(starts, np.where(grams, np.maximum(grams - window + 1, 1), 0))]
    kept = (low - (least & low)).astype(np.int64)
    # Minima of successive windows never move left, so repeats are neighbours.
    kept = kept[np.flatnonzero(np.diff(kept, prepend=-1))]
    text = np.searchsorted(starts, kept, "right") - 1
    # The place among all texts' kept bytes, then in the data, then in characters of the text.
    byte = places[kept - starts[text] + (np.cumsum(sizes) - sizes)[text]]
    character = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    position = character[byte] - character[offsets[:-1]][text]
    return hashes[kept].view(np.int64), position.astype(np.int32), np.bincount(text, minlength=len(sizes))


def _marks(texts: pa.Array, gram: int, window: int) -> pa.StructArray:
    found = [winnow(data, offsets, gram, window) for _, data, offsets in text_slices(texts)]
    hashes, positions, counts = (np.concatenate(x) for x in zip(*found))
    digits, ends = hashes.astype(">i8").tobytes().hex(), 16 * np.cumsum(counts)
    digests = [digits[e - 16 * n : e] for e, n in zip(ends.tolist(), counts.tolist())]
    columns = [list_array(hashes, counts), list_array(positions, counts), pa.array(digests, pa.string())]
    return pa.StructArray.from_arrays(columns, ["hashes", "positions", "digest"])


def fingerprints(docs: DataFrame, texts: list[str], gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``docs`` with every column of ``texts`` replaced by its marks: struct<hashes, positions, digest>.

    Null and blank texts have no marks.  The whole text is read whatever its
    length, and equal texts have equal marks.  Rows go on in small batches,
    so memory depends on the size of single texts only.
    """

    def mark(batches):
        for batch in batches:
            for first in range(0, len(batch), _ROWS):
                part = batch.slice(first, _ROWS)
                columns = [_marks(part.column(c), gram, window) if c in texts else part.column(c) for c in part.schema.names]
                yield pa.record_batch(columns, part.schema.names)

    kinds = ", ".join(f"`{name}` {MARKS if name in texts else kind}" for name, kind in docs.dtypes)
    return docs.mapInArrow(mark, kinds)


def likeness(left: Column, right: Column) -> Column:
    """Share of the distinct hashes of two fingerprints that both have (0 to 1); 1 if neither has any."""
    a, b = left["hashes"], right["hashes"]
    common = F.size(F.array_intersect(a, b))
    either = F.size(F.array_distinct(a)) + F.size(F.array_distinct(b)) - common
    return F.when(either == 0, F.lit(1.0)).otherwise(common / either)
