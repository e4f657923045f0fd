"""Removal of passages that repeat across documents.

Texts are cut into small units, each unit is normalised and hashed, equal
hashes are grouped over the whole corpus, and the occurrence that comes
first stays.  Passages are often pasted into the middle of a line, so units
end at any clause mark or line break rather than at line breaks only.  Where
many words stand without a mark, they end at places that the words around
them choose, which are the same in every copy.  A short clause may repeat by
chance; units are removed only in runs that add up to ``min_words`` words.
In scripts without blanks two characters count as a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.llm.arrays import IS_SPACE, lower_ascii, run_hashes, text_slices, word_bounds
from tickerpulse.session import materialize

MIN_WORDS = 25

#: A unit with more words is cut further, about every ``CUT_EVERY`` words.
LONG_UNIT, CUT_EVERY = 24, 8

_ENDS_UNIT = np.zeros(256, bool)
_ENDS_UNIT[[ord(c) for c in ".,;:!?\n"]] = True
# Clause marks of other scripts: Greek, Armenian, Arabic, Indic, Burmese, Ethiopic, Khmer, Chinese and Japanese.
_MARKS = np.array([ord(c) for c in "\u037e\u0387\u0589\u060c\u061b\u061f\u06d4\u0964\u0965\u104a\u104b\u1361\u1362\u1363\u1364\u1365\u17d4\u17d5"
                   "\u2026\u3001\u3002\uff01\uff0c\uff0e\uff1a\uff1b\uff1f\uff61\uff64"])
# First and last code points of scripts that put no blanks between words.
_UNSPACED = np.array([(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)])
# Bytes that count for equality: letters and digits, and everything beyond ASCII but clause marks.
_COUNTS = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

_UNITS = "id {id}, version bigint, unit int, start int, end int, words int, hash bigint"


def _wide_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, code) of the characters of three and four bytes, and of the clause marks of two."""
    at = np.flatnonzero(data >= 0xC0)
    padded = np.concatenate([data[at[0]:] if len(at) else data[:0], np.zeros(3, np.uint8)]).astype(np.int64)
    first, second, third, fourth = (padded[at - at[:1] + k] & 0x3F for k in range(4))
    lead = data[at]
    code = np.where(
        lead < 0xE0, (first & 0x1F) << 6 | second,
        np.where(lead < 0xF0, (first & 0x0F) << 12 | second << 6 | third, (first & 0x07) << 18 | second << 12 | third << 6 | fourth),
    )
    return at, code


def _cut_long(starts: np.ndarray, ends: np.ndarray, units: np.ndarray, data: np.ndarray, kept: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Where units with many words are cut: after every pair of words whose hash says so."""
    unit = np.searchsorted(units, starts, "right")
    long = (np.bincount(unit, minlength=len(units) + 1)[unit] > LONG_UNIT) & (before[ends] > before[starts])
    starts, ends, unit = starts[long], ends[long], unit[long]
    hashes = run_hashes(lower_ascii(data[kept]), before[starts], before[ends])
    with np.errstate(over="ignore"):
        pair = hashes[1:] * np.uint64(31) + hashes[:-1]
    chosen = (pair >> np.uint64(33)) % np.uint64(CUT_EVERY) == 0
    return ends[1:][chosen & (unit[1:] == unit[:-1])]


def _cut(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Units of some texts: text, number within the text, character bounds, words and hash."""
    ends_here = _ENDS_UNIT[data]
    ends_here[offsets[1:][np.diff(offsets) > 0] - 1] = True
    kept = _COUNTS[data]
    wide, code = _wide_characters(data)
    marks = np.isin(code, _MARKS)
    size = np.where(data[wide] < 0xE0, 2, 3)
    ends_here[(wide + size - 1)[marks]] = True
    for k in range(3):
        kept[(wide + k)[marks & (size > k)]] = False
    unspaced = wide[(np.searchsorted(_UNSPACED[:, 0], code, "right") > np.searchsorted(_UNSPACED[:, 1], code, "left")) & ~marks]
    word_starts, word_ends = word_bounds(data, offsets)
    before = np.concatenate([[0], np.cumsum(kept)])
    ends_here[_cut_long(word_starts, word_ends, np.flatnonzero(ends_here) + 1, data, kept, before) - 1] = True
    ends = np.flatnonzero(ends_here) + 1
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    # Units are hashed over the bytes that count; units without any are left out.
    some = before[ends] > before[starts]
    starts, ends = starts[some], ends[some]
    hashes = run_hashes(lower_ascii(data[kept]), before[starts], before[ends])
    text = np.searchsorted(offsets, starts, "right") - 1
    words = np.searchsorted(word_starts, ends) - np.searchsorted(word_starts, starts)
    words += (np.searchsorted(unspaced, ends) - np.searchsorted(unspaced, starts)) // 2
    # Bounds leave out white space before the unit.
    skip = np.concatenate([np.flatnonzero(~IS_SPACE[data]), [len(data)]])
    starts = skip[np.searchsorted(skip, starts)]
    character = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    first = np.searchsorted(text, text)
    base = character[offsets[:-1]][text]
    return {
        "text": text, "unit": np.arange(len(text)) - first, "start": character[starts] - base,
        "end": character[ends] - base, "words": words, "hash": hashes.view(np.int64),
    }


def units(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, version, unit, start, end, words, hash): every clause of every text with its character bounds."""

    def cut(batches):
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                found = _cut(data, offsets)
                row = pa.array(found.pop("text") + first)
                yield pa.record_batch({
                    "id": batch.column("id").take(row), "version": batch.column("version").take(row),
                    **{k: pa.array(v.astype(np.int64 if k == "hash" else np.int32)) for k, v in found.items()},
                })

    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version"), F.col(text_column).alias("text"))
    return rows.mapInArrow(cut, _UNITS.format(id=dict(rows.dtypes)["id"]))


def repeated_spans(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """(<id>, version, start, end, words, first_<id>): the passages to remove, one row each.

    Units are compared by their letters and digits, A-Z as a-z.  The
    occurrence with the least id (null before all others) stays, and within
    a text the first one; every later one that stands in a run of repeated
    units of at least ``min_words`` words is removed.  ``start`` and ``end``
    count characters of the original text.  Repeated rows (same id and text)
    are one document; ``version`` tells apart texts with the same id.  Null
    and empty texts have no units.
    """
    found = units(docs, id_column, text_column)
    place = F.struct("id", "version", "unit")
    first = found.groupBy("hash").agg(F.min(place).alias("kept"), F.max(place).alias("last"))
    # Written out, so that Spark can split the join where one clause has a large part of all units.
    first = materialize(first.filter(~F.col("kept").eqNullSafe(F.col("last"))).drop("last"), "first_units")
    later = found.join(first, "hash").filter(~place.eqNullSafe(F.col("kept"))).select(
        "id", "version", "unit", "start", "end", "words", F.col("kept.id").alias("kept")
    )
    # All units of a text meet in one task, for the two steps that follow.  Repeated rows bring units more than once.
    later = later.repartition("id", "version").distinct()
    run = F.col("unit") - F.row_number().over(Window.partitionBy("id", "version").orderBy("unit"))
    runs = later.withColumn("run", run).groupBy("id", "version", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"),
        F.max_by("kept", F.struct("words", "kept")).alias("first"),
    )
    return runs.filter(F.col("words") >= min_words).select(
        F.col("id").alias(id_column), "version", "start", "end", "words", F.col("first").alias(f"first_{id_column}")
    )


def _without(text: Column, spans: Column) -> Column:
    """The text outside the spans, which are in order and don't overlap."""
    state = F.aggregate(
        spans, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda s, x: F.struct(
            F.concat(s["out"], F.substring(text, s["at"] + 1, x["start"] - s["at"])).alias("out"), x["end"].alias("at")
        ),
    )
    return F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without later copies of repeated passages, with the removed spans in ``removed_spans``.

    The spans (start, end, words) refer to the original text, so what was
    removed can be found again.  Texts without repeats stay as they are.
    """
    spans = repeated_spans(docs, id_column, text_column, min_words).groupBy(id_column, "version").agg(
        F.array_sort(F.collect_list(F.struct("start", "end", "words"))).alias("_spans")
    )
    spans = spans.select(F.col(id_column).alias("_id"), F.col("version").alias("_version"), "_spans")
    match = docs[id_column].eqNullSafe(spans["_id"]) & (F.xxhash64(docs[text_column]) == spans["_version"])
    joined = docs.join(spans, match, "left")
    text = F.when(F.col("_spans").isNull(), F.col(text_column)).otherwise(_without(F.col(text_column), F.col("_spans")))
    empty = F.array().cast("array<struct<start:int,end:int,words:bigint>>")
    return joined.withColumn(text_column, text).withColumn("removed_spans", F.coalesce("_spans", empty)).drop("_id", "_version", "_spans")
