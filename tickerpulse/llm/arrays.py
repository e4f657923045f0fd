"""Text columns as byte arrays, for functions that work on a whole Arrow batch at once.

A text column already is one run of UTF-8 bytes plus offsets.  The helpers
here find words and hash runs of bytes over that buffer with numpy, in
slices of about a megabyte, so that memory does not grow with the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 16
_POWERS = 1 << 16


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A fixed random-looking value per byte, and the powers of an odd multiplier.
BYTE_VALUE = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
POWER = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(_POWERS - 1, MULTIPLIER), dtype=np.uint64)])

#: ASCII white space: the blank and the control characters tab to carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of rows of about ``size`` bytes; null texts are empty.

    ``offsets`` has one entry more than the run has rows.  A row is never
    cut: one that is longer than ``size`` makes a run of its own.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offset_buffer, data_buffer = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z; every other byte stays."""
    return data + ((data >= 0x41) & (data <= 0x5A)).astype(np.uint8) * np.uint8(0x20)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs without white space; a run never crosses a text's end."""
    inside = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.roll(inside, 1), np.roll(inside, -1)
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every run ``data[start:end]``; equal bytes have equal hashes.  Runs are not empty."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    place = ranges(np.zeros_like(lengths), lengths)
    value = BYTE_VALUE[data[ranges(starts, lengths)]]
    # The place wraps for runs over 65,536 bytes; their length still enters the hash.
    return scramble(np.add.reduceat(value * POWER[place % _POWERS], firsts) + lengths.astype(np.uint64))


def ranges(firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """first, first + 1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(firsts - ends + lengths, lengths)


def list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Arrow lists of ``counts`` values each, cut from ``values`` in order."""
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), values)


def texts_of_runs(offsets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per text, where its runs begin in ``starts`` (one entry more than there are texts)."""
    return np.searchsorted(starts, offsets)
