"""Winnowed fingerprints against a plain window-by-window version."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tickerpulse.llm import winnowing as W
from tickerpulse.llm.arrays import text_slices

TEXTS = [
    None, "", " \n\t", "a", "short", "The quick brown fox jumps over the lazy dog. " * 3, "aaaaaaaaaa" * 40,
    "été à la plage, où l'on mange des crêpes et boit du thé", "x" * 31 + "y" * 31, "word " * 70_000,
    "The quick brown fox jumps over the lazy dog. " * 3,
]


def plain(text: str | None, gram: int, window: int) -> list[int]:
    """Positions kept by the definition: per window the rightmost least hash."""
    chars = [(i, b) for i, c in enumerate(text or "") if c not in " \t\n\r\x0b\x0c" for b in c.lower().encode()]
    if not chars:
        return []
    values = np.array([W.BYTE_VALUE[b] for _, b in chars] + [0] * max(gram - len(chars), 0), np.uint64)
    keys = [int(h) >> 32 for h in W._gram_hashes(values, gram)]
    kept = set()
    for i in range(max(len(keys) - window + 1, 1)):
        part = keys[i : i + window]
        kept.add(i + max(j for j, k in enumerate(part) if k == min(part)))
    return [chars[i][0] for i in sorted(kept)]


def test_marks_match_the_definition(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, text string")
    got = {r.id: r.m for r in W.fingerprints(rows.withColumnRenamed("text", "m"), ["m"]).collect()}
    for i, text in enumerate(TEXTS):
        assert got[i].positions == plain(text, W.GRAM, W.WINDOW)
        assert len(got[i].digest) == 16 * len(got[i].hashes)
    assert got[5] == got[10] and got[0].digest == got[1].digest == ""


def test_common_run_gives_a_common_mark():
    rng = np.random.default_rng(1)
    letters = np.array(list("abcdefghij"))
    run = "".join(rng.choice(letters, W.GRAM + W.WINDOW - 1))
    texts = ["".join(rng.choice(letters, 200)) + run + "".join(rng.choice(letters, n)) for n in range(20)]
    _, data, offsets = next(text_slices(pa.array(texts)))
    hashes, _, counts = W.winnow(data, offsets)
    marks = [set(part.tolist()) for part in np.split(hashes, np.cumsum(counts)[:-1])]
    assert all(a & b for a in marks for b in marks)


def test_likeness(spark):
    rows = spark.createDataFrame([("", None), ("some text that is long enough", "some text that is long enough"), ("some text", "")], "a string, b string")
    got = [r[0] for r in W.fingerprints(rows, ["a", "b"]).select(W.likeness(F.col("a"), F.col("b"))).collect()]
    assert got == [1.0, 1.0, 0.0]
