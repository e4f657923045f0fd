"""The corpus pipeline over small folders of tables.  All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline as CP
import pytest
from pyspark.sql import functions as F

DOCUMENTS = "doc_id long, source string, lang string, text string, n_chars long"
LETTERS = {"en": "abcdefghij", "fr": "klmnopqrst"}


def text(rng: random.Random, n: int, lang: str = "en") -> str:
    return "\n".join(
        " ".join("".join(rng.choice(LETTERS[lang]) for _ in range(rng.randint(3, 8))) for _ in range(min(12, n - i))) for i in range(0, n, 12)
    )


def changed(rng: random.Random, original: str, at: int = 0) -> str:
    """The text with one word replaced in every line from ``at`` on, so that no three lines repeat but few shingles differ."""
    lines = original.split("\n")
    return "\n".join([*lines[:at], *(" ".join([text(rng, 1), *x.split(" ")[1:]]) if i % 3 == 0 else x for i, x in enumerate(lines[at:]))])


@pytest.fixture
def folder(spark, tmp_path):
    def write(rows, items=()):
        full = [(i, s, lang, t, len(t) if t is not None else None) for i, s, lang, t in rows]
        spark.createDataFrame(full, DOCUMENTS).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
        spark.createDataFrame(list(items), "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)

    return write


def before_mixing(spark, sf_dir: str):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    kinds = docs.dtypes
    for _, stage in CP.STAGES[:-1]:
        docs = stage(spark, docs, sf_dir)
        assert docs.dtypes == kinds
    return docs


def test_planted_documents_go_and_clean_ones_stay(spark, folder):
    rng = random.Random(5)
    clean = {i: text(rng, 300 + i, "en" if i % 2 else "fr") for i in range(1, 31)}
    copies = {100 + i: clean[i] for i in range(1, 11)}
    item = text(rng, 20).replace("\n", " ")
    leaks = {200 + i: f"{text(rng, 200)}\n{item}\n{text(rng, 200)}" for i in range(5)}
    odd = {300: None, 301: "", 302: "12 34 !?"}
    rows = [(i, "ab"[i % 2], "en" if i % 2 else "fr", t) for i, t in {**clean, **copies, **leaks, **odd}.items()]
    sf_dir = folder(rows, [(1, item), (2, None), (3, "")])
    left = before_mixing(spark, sf_dir).collect()
    assert {r.doc_id: r.text for r in left} == clean and len(left) == len(clean)
    mixed = Counter(r.doc_id for r in CP.run(spark, sf_dir).collect())
    assert set(mixed) <= set(clean) and max(mixed.values()) <= 2


def test_texts_with_the_same_id_or_none_are_documents_of_their_own(spark, folder):
    rng = random.Random(6)
    texts = [text(rng, 200) for _ in range(6)]
    item = text(rng, 20).replace("\n", " ")
    ids = [None, None, 7, 7, 8, 9]
    rows = [(i, "a", "en", t) for i, t in zip(ids, texts)] + [(None, "a", "en", f"{text(rng, 90)} {item}"), (7, None, None, f"{text(rng, 90)} {item}")]
    left = before_mixing(spark, folder([*rows, rows[0]], [(1, item)]))
    assert sorted(r.text for r in left.collect()) == sorted(texts)


def test_near_copies_within_the_bit_distance_leave_one(spark, folder):
    from tickerpulse.llm.simhash import MAX_BITS, simhash

    rng = random.Random(8)
    pairs = []
    while len(pairs) < 8:
        first = text(rng, 900)
        second = first + " " + text(rng, 1)
        if (simhash(first) ^ simhash(second)).bit_count() <= MAX_BITS:
            pairs.append((first, second))
    docs = spark.createDataFrame([(2 * i + k, "a", "en", t, 0) for i, pair in enumerate(pairs) for k, t in enumerate(pair)], DOCUMENTS)
    left = CP.remove_near_duplicates(spark, docs, "").select("doc_id").collect()
    assert sorted(r.doc_id for r in left) == [2 * i for i in range(8)]


def test_corpus_without_languages_keeps_texts_with_letters(spark, folder):
    rows = [(1, "a", None, "some words"), (2, "a", None, "12 34"), (3, None, None, None), (4, None, None, "漢字")]
    assert {r.doc_id for r in before_mixing(spark, folder(rows)).collect()} == {1, 4}


def test_empty_corpus(spark, folder):
    assert CP.run(spark, folder([])).collect() == []
