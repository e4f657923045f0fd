"""Document quality by Bradley-Terry pairwise ranking.

From pairs of a good and a bad document the model learns a score whose
difference gives the chance that the first is the better one (logistic loss
on the difference of their features).  Documents count as good from the
score quantile that leaves out as large a share as is labelled bad.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.arrays import lower_ascii, run_hashes, text_slices, word_bounds

#: Labelled documents that the model is fitted on at most; they are drawn by a hash of their id.
TRAINING_DOCUMENTS = 20_000
#: Good documents that each bad one is compared with.
PAIRS_EACH = 20
#: Score of a document at the quantile that parts good from bad.
THRESHOLD = 0.7
_RIDGE = 1e-2
# The worth of documents is counted in steps of this part of one, up to so many to either side.
_STEPS, _MOST_STEPS = 1_000, 100_000

# Byte classes whose share of the text is a feature.
_CLASSES = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,", "!?", "#$%&*", "|/\\<>{}[]=_~^+", "\n", "\"'()-:;@"]
_CLASS = np.zeros((len(_CLASSES), 256))
for _i, _bytes in enumerate(_CLASSES):
    _CLASS[_i, [ord(c) for c in _bytes]] = 1


def _features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of features per text: make-up of the bytes, repetition and length of words, length of the text."""
    size = np.diff(offsets)
    text = np.repeat(np.arange(len(size)), size)
    counts = np.bincount(text * 256 + data, minlength=len(size) * 256).reshape(-1, 256)
    shares = counts @ _CLASS.T / np.maximum(size, 1)[:, None]
    starts, ends = word_bounds(data, offsets)
    hashes = run_hashes(lower_ascii(data), starts, ends)
    of = np.searchsorted(offsets, starts, "right") - 1
    words = np.bincount(of, minlength=len(size))
    n = np.maximum(words, 1)
    order = np.lexsort((hashes, of))
    new = np.ones(len(of), bool)
    new[1:] = (np.diff(of[order]) != 0) | (hashes[order][1:] != hashes[order][:-1])
    distinct = np.bincount(of[order][new], minlength=len(size))
    same = np.zeros(len(of), bool)
    same[1:] = (np.diff(of) == 0) & (hashes[1:] == hashes[:-1])
    # Distinct words grow more slowly than words; the exponent takes out most of the length.
    variety = distinct / n**0.85
    capital = np.bincount(of, (data[starts] >= 0x41) & (data[starts] <= 0x5A), len(size)) / n
    return np.column_stack([
        np.sqrt(shares), variety, distinct / n, np.bincount(of[same], minlength=len(size)) / n, capital,
        np.bincount(of, ends - starts, len(size)) / n / 10, np.log1p(words) / 10, words == 0,
    ])


def features(text: Column) -> Column:
    """array<double> of the features of a text; null texts count as empty."""

    @F.arrow_udf("array<double>")
    def of(texts: pa.Array) -> pa.Array:
        rows = [_features(data, offsets) for _, data, offsets in text_slices(texts)]
        table = np.concatenate(rows)
        ends = np.arange(0, table.size + 1, table.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, table.ravel())

    return of(text)


@dataclass
class Ranking:
    """Weights of the features and the score at which good documents begin."""

    weights: list[float]
    cut: float

    def score(self, text: Column) -> Column:
        """0 to 1, higher for better documents, ``THRESHOLD`` at the cut."""
        return 1 / (1 + F.exp(-(_worth(text, self.weights) - self.cut + float(np.log(THRESHOLD / (1 - THRESHOLD))))))


def _worth(text: Column, weights: list[float]) -> Column:
    terms = F.zip_with(features(text), F.array(*map(F.lit, weights)), lambda x, w: x * w)
    return F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)


def _cut(worths: DataFrame) -> float:
    """The worth below which as large a share of all rows (worth, good) lies as is not good.

    Rows are counted per step of worth, so the driver gets a bounded number
    of counts and the result doesn't depend on how rows are partitioned.
    """
    step = F.least(F.greatest(F.floor(F.col("worth") * _STEPS), F.lit(-_MOST_STEPS)), F.lit(_MOST_STEPS))
    counts = worths.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("good") > 0).alias("good"))
    steps = counts.orderBy("step").toPandas()
    below = steps["n"].cumsum().to_numpy() > steps["n"].sum() - steps["good"].sum()
    return float(steps["step"].iat[int(below.argmax()) if below.any() else -1]) / _STEPS


def fit_pairs(table: np.ndarray, good: np.ndarray, seed: int = 0) -> np.ndarray:
    """Weights that minimise the logistic loss on feature differences of (good, bad) pairs, by Newton steps."""
    rng = np.random.default_rng(seed)
    bad_rows = np.repeat(np.flatnonzero(~good), PAIRS_EACH)
    weights = np.zeros(table.shape[1])
    if not good.any() or not len(bad_rows):
        return weights
    differences = table[rng.choice(np.flatnonzero(good), len(bad_rows))] - table[bad_rows]
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(differences @ weights, -30, 30)))
        slope = differences.T @ (1 - chance) / len(differences) - _RIDGE * weights
        curve = (differences * (chance * (1 - chance))[:, None]).T @ differences / len(differences)
        step = np.linalg.solve(curve + _RIDGE * np.eye(len(weights)), slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def train(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
    size: int = TRAINING_DOCUMENTS,
) -> Ranking:
    """Fit on at most ``size`` labelled documents, chosen by a hash of their id.

    Where good documents begin is taken from all labelled ones.  Null labels
    are passed over.  With labels of one kind only, all documents score alike.
    """
    usable = labels.filter(F.col(label_column).isNotNull()).select(F.col(id_column).alias("_id"), F.col(label_column).alias("_good"))
    # No more than ``size`` short rows, so texts can stay where they are.
    chosen = F.broadcast(usable.orderBy(F.xxhash64("_id"), "_id", "_good").limit(size))
    rows = docs.join(chosen, docs[id_column] == chosen["_id"]).select("_id", "_good", features(docs[text_column]).alias("x")).toPandas()
    if rows.empty:
        return Ranking([0.0] * _features(np.zeros(0, np.uint8), np.zeros(2, np.int64)).shape[1], 0.0)
    rows = rows.sort_values("_id")
    table, good = np.stack(rows["x"].to_numpy()), rows["_good"].to_numpy() > 0
    weights = fit_pairs(table, good)
    worths = docs.select(F.col(id_column).alias("_doc"), _worth(F.col(text_column), weights.tolist()).alias("worth"))
    labelled = worths.join(usable, F.col("_doc") == F.col("_id")).select("worth", F.col("_good").alias("good"))
    return Ranking(weights.tolist(), _cut(labelled))
