"""Near-duplicates by SimHash with a generalised pigeonhole search.

Each text gets a 64-bit fingerprint; texts whose fingerprints differ in few
bits are linked, and linked texts form groups.  To find the links without
comparing all fingerprints, the 64 bits are dealt into parts, correlated
bits together, and every part gets a threshold of its own.  If the
thresholds t satisfy ``sum(t + 1) = max_bits + 1``, two fingerprints within
``max_bits`` are within the threshold in at least one part, so probing the
parts finds every link.  The parts and thresholds with the lowest estimated
number of probes and candidates are chosen by dynamic programming on the bit
statistics of all fingerprints; the choice affects the cost only.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.operators.graph import component_labels
from tickerpulse.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
BITS = 64
SEED = 42

# Relative cost of comparing a candidate pair against shuffling one probe row.
CANDIDATE_COST = 0.1
# Shingles whose bits are counted at a time.
_BLOCK = 1 << 15


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as an unsigned number; 0 if it has no words.

    A bit is set if more than half of the shingle hashes have it.  A-Z count
    as a-z, words end at ASCII white space, repeated shingles count each
    time, and a text of fewer words is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    bounds = zip(starts[:n].tolist(), ends[len(words) - n :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in bounds), np.uint64, n)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, n, _BLOCK):
        block = hashes[i : i + _BLOCK]
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit fingerprint of a text as a (signed) bigint."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return of(text)


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and, for every pair of bits, how many have both set."""

    def count(batches):
        both = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for i in range(0, len(values), _BLOCK):
                raw = np.ascontiguousarray(values[i : i + _BLOCK]).view(np.uint8).reshape(-1, 8)
                bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
                both += bits.T @ bits
        a, b = np.divmod(np.arange(BITS * BITS), BITS)
        yield pa.record_batch({"a": a, "b": b, "n": both.ravel().astype(np.int64)})

    rows = prints.select("fp").mapInArrow(count, "a bigint, b bigint, n bigint").groupBy("a", "b").agg(F.sum("n")).collect()
    both = np.zeros((BITS, BITS))
    for a, b, n in rows:
        both[a, b] = n
    return prints.count(), both


def correlated_parts(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Bits dealt into ``parts`` groups of nearly equal size, correlated bits together."""
    mean = np.diag(both) / max(n, 1)
    spread = np.sqrt(mean * (1 - mean))
    cov = np.abs(both / max(n, 1) - np.outer(mean, mean)) / np.maximum(np.outer(spread, spread), 1e-9)
    free, out = set(range(BITS)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        # Start from the free bit most tied to the rest, then add the one most tied to the part.
        part = [max(free, key=lambda b: (cov[b, sorted(free - {b})].sum(), -b))]
        free.remove(part[0])
        while len(part) < size:
            part.append(max(free, key=lambda b: (cov[b, part].sum(), -b)))
            free.remove(part[-1])
        out.append(sorted(part))
    return out


def _near_share(differ: np.ndarray) -> np.ndarray:
    """P(number of differing bits = k) for k = 0, 1, ..., given each bit's chance to differ."""
    share = np.ones(1)
    for p in differ:
        share = np.convolve(share, [1 - p, p])
    return share


def choose_parts(n: int, both: np.ndarray, max_bits: int) -> list[tuple[list[int], int]]:
    """(bits, threshold) of every part that is probed, at the lowest estimated cost.

    For each number of parts, dynamic programming spreads ``max_bits + 1``
    units over the parts: a part with u units is probed up to distance
    u - 1, one with none is not probed.
    """
    n = max(n, 1)
    mean = np.diag(both) / n
    differ = 2 * mean * (1 - mean)
    best: tuple[float, list[tuple[list[int], int]]] | None = None
    for count in range(1, max_bits + 2):
        plan = {0: (0.0, [])}
        for part in correlated_parts(n, both, count):
            near = np.cumsum(_near_share(differ[part]))
            ball = np.cumsum([_choose(len(part), k) for k in range(max_bits + 1)])
            grown: dict[int, tuple[float, list]] = {}
            for used, (cost, chosen) in plan.items():
                for units in range(max_bits + 2 - used):
                    more = n * (1 + ball[units - 1]) + CANDIDATE_COST * n * n * near[min(units - 1, len(part))] if units else 0.0
                    option = (cost + more, chosen + [(part, units - 1)] if units else chosen)
                    if used + units not in grown or option[0] < grown[used + units][0]:
                        grown[used + units] = option
            plan = grown
        if best is None or plan[max_bits + 1][0] < best[0]:
            best = plan[max_bits + 1]
    return best[1]


def _choose(n: int, k: int) -> int:
    out = 1
    for i in range(k):
        out = out * (n - i) // (i + 1)
    return out


def _signed(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(src, dst) for pairs of different fingerprints ``fp`` within ``max_bits`` bits, src < dst.

    A pair that agrees in several parts may come more than once.
    """
    n, both = bit_statistics(prints)
    parts = choose_parts(n, both, max_bits)

    def key(i: int, value: Column) -> Column:
        return F.struct(F.lit(i).alias("part"), value.bitwiseAND(F.lit(_signed(parts[i][0]))).alias("value"))

    def ball(i: int) -> Column:
        part, threshold = parts[i]
        flips = [_signed(f) for k in range(threshold + 1) for f in combinations(part, k)]
        return F.transform(F.array(*map(F.lit, flips)), lambda flip: key(i, F.col("fp").bitwiseXOR(flip)))

    keys = [key(i, F.col("fp")) for i in range(len(parts))]
    probes = [ball(i) for i in range(len(parts))]
    index = prints.select(F.col("fp").alias("src"), F.inline(F.array(*keys)))
    probe = prints.select(F.col("fp").alias("dst"), F.inline(F.flatten(F.array(*probes))))
    near = (F.col("src") < F.col("dst")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits)
    return index.join(probe, (index.part == probe.part) & (index.value == probe.value) & near).select("src", "dst")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """(<id>, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the least id of the documents that can be reached
    over links of at most ``max_bits`` differing bits, the document itself
    included.  Equal fingerprints are searched once, however many documents
    have them.  Null, empty and blank texts have the fingerprint 0 and are
    linked like others.  Repeated rows come out as often as they go in; a
    row with a null id gets a component, but never names one unless its
    whole component has null ids.
    """
    prints, of_class = _grouped(docs, F.col(id_column), fingerprint(F.col(text_column), shingle_words), max_bits)
    least = of_class.groupBy("component").agg(F.min("first").alias("component_id"))
    named = of_class.join(least, "component").select("fp", "component_id")
    return prints.join(named, "fp").select(F.col("id").alias(id_column), F.col("fp").alias("fingerprint"), "component_id")


def _grouped(docs: DataFrame, row: Column, print_: Column, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """(id, fp) of every row, and (fp, first, component) of every fingerprint with the least ``id`` that has it."""
    prints = materialize(docs.select(row.alias("id"), print_.alias("fp")), "simhash")
    classes = materialize(prints.groupBy("fp").agg(F.min("id").alias("first")), "simhash_classes")
    labels = materialize(component_labels(links(classes.select("fp"), max_bits)), "simhash_components")
    return prints, classes.join(labels.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )


def keep_first(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """One document of every near-duplicate group: the one with the least id, all its columns as they were.

    Documents are told apart by id and text, so different texts that share
    an id, or have none, are documents of their own.  Null ids come after all
    others.  Repeated rows (same id and text) leave one row.
    """
    version = F.xxhash64(text_column)
    row = F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), version.alias("version"))
    _, of_class = _grouped(docs, row, fingerprint(F.col(text_column), shingle_words), max_bits)
    kept = of_class.groupBy("component").agg(F.min("first").alias("kept")).select(
        F.col("kept.id").alias("_kept"), F.col("kept.version").alias("_kept_version")
    )
    rows = docs.join(kept, docs[id_column].eqNullSafe(kept["_kept"]) & (version == kept["_kept_version"]))
    return rows.dropDuplicates(["_kept", "_kept_version"]).select(*(docs[c] for c in docs.columns))
