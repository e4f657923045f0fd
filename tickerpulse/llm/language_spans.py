"""Language identification of mixed-language text.

The script of a word narrows its candidate languages, letter trigrams score
the word in each of them, and a Viterbi pass over the words of a text, with
a penalty for every change of language, labels the spans.  The trigram
counts are learned from all labelled texts.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.arrays import MULTIPLIER, list_array, scramble, text_slices

UNDETERMINED = "und"
#: Trigrams are counted in this many hashed cells, which bounds the model's size.
CELL_BITS = 15
#: Cost of changing the language between two words, in nats.
SWITCH_PENALTY = 8.0
#: A language uses a script if at least this share of its letters is in it.
SCRIPT_SHARE = 0.01
#: Words whose paths are found together.
_WORDS_AT_ONCE = 400_000

# First code points of Unicode ranges and the script of each range.
SCRIPT_RANGES = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0780, "Other"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Other Indic"),
    (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Other"), (0x0E00, "Thai"), (0x0E80, "Other"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Other"), (0x1E00, "Latin"), (0x1F00, "Greek"),
    (0x2000, "Other"), (0x3040, "Kana"), (0x3100, "Other"), (0x3400, "Han"), (0xA000, "Other"),
    (0xAC00, "Hangul"), (0xD7B0, "Other"), (0xF900, "Han"), (0xFB00, "Other"), (0x20000, "Han"),
]
_RANGE_STARTS = np.array([start for start, _ in SCRIPT_RANGES])
_SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})
_RANGE_SCRIPT = np.array([_SCRIPTS.index(name) for _, name in SCRIPT_RANGES])

RESULT = "struct<lang: string, score: double, spans: array<struct<start: int, end: int, lang: string>>>"


@lru_cache(maxsize=1)
def _small_letters() -> np.ndarray:
    """The lower-case code point of every letter, 0 for what is not a letter."""
    letters = [chr(c) if chr(c).isalpha() else "\0" for c in range(sys.maxunicode + 1)]
    return np.array([ord(x.lower()) if len(x.lower()) == 1 else ord(x) for x in letters], np.uint32)


@dataclass
class Words:
    """Words (runs of letters) of some texts: trigram cells of their letters, bounds and script."""

    cells: np.ndarray
    firsts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    per_text: np.ndarray


def _words(data: np.ndarray, offsets: np.ndarray) -> Words:
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    bounds = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    low = _small_letters()[codes]
    edge = np.zeros(len(codes) + 1, bool)
    edge[bounds] = True
    before = np.where(edge[:-1], 0, np.concatenate([[0], low[:-1]])) if len(low) else low
    after = np.where(edge[1:], 0, np.concatenate([low[1:], [0]])) if len(low) else low
    at = np.flatnonzero(low)
    with np.errstate(over="ignore"):
        mixed = (before[at].astype(np.uint64) * MULTIPLIER + low[at]) * MULTIPLIER + after[at].astype(np.uint64)
    firsts = np.flatnonzero(before[at] == 0)
    starts, ends = at[firsts], at[np.flatnonzero(after[at] == 0)] + 1
    text = np.searchsorted(bounds, starts, "right") - 1
    return Words(
        (scramble(mixed) >> np.uint64(64 - CELL_BITS)).astype(np.int64), firsts, starts - bounds[text], ends - bounds[text],
        _RANGE_SCRIPT[np.searchsorted(_RANGE_STARTS, codes[starts], "right") - 1],
        np.bincount(text, minlength=len(offsets) - 1),
    )


@dataclass
class LanguageModel:
    """Log-probabilities of trigram cells per language and the languages that each script allows."""

    languages: list[str]
    log_share: np.ndarray
    allowed: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        """Log-likelihood of every word in every language; languages that don't use its script are ruled out."""
        if not len(words.firsts):
            return np.zeros((0, len(self.languages)), np.float32)
        scores = np.add.reduceat(self.log_share[words.cells], words.firsts, axis=0)
        return np.where(self.allowed[words.scripts], scores, scores.min(axis=1, keepdims=True) - 1e3)


def train(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """Count letter trigrams and scripts per language over all rows with a language.

    Null languages and null texts are passed over.  What reaches the driver
    is one number per language and cell.
    """
    cells, scripts = 1 << CELL_BITS, len(_SCRIPTS)

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for first, data, offsets in text_slices(batch.column(1)):
                words = _words(data, offsets)
                lengths = np.diff(np.append(words.firsts, len(words.cells)))
                of_word = np.repeat(langs[first : first + len(words.per_text)], words.per_text)
                for lang in set(of_word.tolist()):
                    own = of_word == lang
                    total = totals.setdefault(lang, np.zeros(cells + scripts, np.int64))
                    total[:cells] += np.bincount(words.cells[np.repeat(own, lengths)], minlength=cells)
                    total[cells:] += np.bincount(words.scripts[own], lengths[own], scripts).astype(np.int64)
        for lang, total in totals.items():
            some = np.flatnonzero(total)
            yield pa.record_batch({"lang": pa.array([lang] * len(some), pa.string()), "cell": some, "n": total[some]})

    labelled = docs.filter(F.col(lang_column).isNotNull()).select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text"))
    counts = labelled.mapInArrow(count, "lang string, cell bigint, n bigint").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((cells + scripts, len(languages)))
    for i, lang in enumerate(languages):
        own = counts[counts["lang"] == lang]
        table[own["cell"], i] = own["n"]
    seen, of_script = table[:cells], table[cells:]
    share = (seen + 0.5) / (seen.sum(axis=0) + 0.5 * cells)
    allowed = of_script >= SCRIPT_SHARE * of_script.sum(axis=0)
    if not languages:
        return LanguageModel([], np.zeros((cells, 0), np.float32), np.zeros((scripts, 0), bool))
    # A script that no language uses rules none out.
    return LanguageModel(languages, np.log(share).astype(np.float32), allowed | ~allowed.any(axis=1, keepdims=True))


def best_path(scores: np.ndarray, per_text: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of every word on the best path through each text.

    All texts advance one word at a time together, longest first, so that
    the texts still running are always the first ones.
    """
    labels = np.zeros(len(scores), np.int16)
    order = np.argsort(-per_text, kind="stable")
    lengths = per_text[order]
    begins = (np.cumsum(per_text) - per_text)[order]
    running = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    total = np.zeros((len(order), scores.shape[1]), np.float32)
    came_from = np.zeros((len(scores), scores.shape[1]), np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    for step, n in enumerate(running.tolist()):
        at, now = begins[:n] + step, total[:n]
        if step:
            top = now.argmax(axis=1).astype(np.int16)
            switched = now[np.arange(n), top] - penalty
            change = switched[:, None] > now
            came_from[at] = np.where(change, top[:, None], own)
            now = np.where(change, switched[:, None], now)
        total[:n] = now + scores[at]
    state = total.argmax(axis=1).astype(np.int16)
    for step in range(len(running) - 1, -1, -1):
        n = running[step]
        at = begins[:n] + step
        labels[at] = state[:n]
        state[:n] = came_from[at, state[:n]] if step else state[:n]
    return labels


def _label(model: LanguageModel, parts: list[tuple[Words, np.ndarray]], penalty: float) -> pa.StructArray:
    per_text = np.concatenate([w.per_text for w, _ in parts])
    labels = best_path(np.concatenate([s for _, s in parts]), per_text, penalty)
    starts, ends = (np.concatenate([getattr(w, name) for w, _ in parts]) for name in ("starts", "ends"))
    text = np.repeat(np.arange(len(per_text)), per_text)
    letters = np.zeros((len(per_text), len(model.languages)))
    np.add.at(letters, (text, labels), ends - starts)
    total, best = letters.sum(axis=1), letters.argmax(axis=1)
    names = pa.array([*model.languages, UNDETERMINED], pa.string())
    lang = names.take(pa.array(np.where(total > 0, best, len(model.languages))))
    score = letters[np.arange(len(best)), best] / np.maximum(total, 1)
    new = np.ones(len(labels), bool)
    new[1:] = (np.diff(labels) != 0) | (np.diff(text) != 0)
    firsts = np.flatnonzero(new)
    lasts = np.append(firsts[1:], len(labels))[: len(firsts)] - 1
    spans = pa.StructArray.from_arrays(
        [pa.array(starts[firsts].astype(np.int32)), pa.array(ends[lasts].astype(np.int32)), names.take(pa.array(labels[firsts]))],
        ["start", "end", "lang"],
    )
    per = np.bincount(text[firsts], minlength=len(per_text))
    return pa.StructArray.from_arrays([lang, pa.array(score), list_array(spans, per)], ["lang", "score", "spans"])


def identify(text: Column, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> Column:
    """struct<lang, score, spans> of a text.

    ``spans`` are the runs of words in one language, with character bounds;
    ``lang`` is the language with most letters and ``score`` its share of
    the letters.  A text without letters (null and empty texts too), or a
    model without languages, gives ``und``, 0 and no spans.
    """

    if not model.languages:
        none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.array().alias("spans"))
        return none.cast(RESULT)

    @F.arrow_udf(RESULT)
    def of(texts: pa.Array) -> pa.Array:
        done, parts, waiting = [], [], 0
        for _, data, offsets in text_slices(texts):
            words = _words(data, offsets)
            parts.append((words, model.word_scores(words)))
            waiting += len(words.firsts)
            if waiting > _WORDS_AT_ONCE:
                done.append(_label(model, parts, penalty))
                parts, waiting = [], 0
        if parts:
            done.append(_label(model, parts, penalty))
        return pa.concat_arrays(done)

    return of(text)
