"""Benchmark decontamination by size-partitioned MinHash containment search.

Finds test items that a document contains, however long the document is.
An item with n distinct shingles of which at least ``share`` lie in a
document misses at most ``n - ceil(share * n)`` of them, so among its
``n - ceil(share * n) + 1`` least shingle hashes one must be in the
document.  Those minima are the item's sketch: items of each size get
sketches as long as their size needs, and no contained item is missed.
Candidates are then checked on the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.session import materialize

SHINGLE_WORDS = 5
SHARE = 0.8
# Lengths of items that are searched by their whole word sequence.
_SHORT = range(2, SHINGLE_WORDS)


# Code points of scripts that put no blanks between words (Thai, Lao, Burmese, Khmer, Kana and Han); each of their
# characters counts as a word.
_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
_WORD = rf"([\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED}]]+|[{_UNSPACED}&&[\p{{L}}\p{{N}}]]\p{{M}}*)"


def _words(text: Column) -> Column:
    """Runs of letters, marks and digits in lower case; null texts have none."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD), F.lit(1))


def _runs(words: str, make, size: int = SHINGLE_WORDS) -> Column:
    """``make(i)`` for every place i at which a shingle starts; no shingles for too few words."""
    n = F.size(words) - size
    return F.when(n >= 0, F.transform(F.sequence(F.lit(0), F.greatest(n, F.lit(0))), make)).otherwise(F.array())


def _shingle_hashes(words: str, size: int = SHINGLE_WORDS) -> Column:
    return _runs(words, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(size))), size)


def _shingles(words: str) -> Column:
    return F.array_distinct(_runs(words, lambda i: F.array_join(F.slice(words, i + 1, SHINGLE_WORDS), " ")))


def item_sketches(items: DataFrame, item_column: str = "item_id", text_column: str = "text", share: float = SHARE) -> DataFrame:
    """(item, length, hash): the least shingle hashes of every item, as many as its size calls for.

    ``length`` is the number of words in a shingle: five, or for a shorter item all
    its words, which are its only shingle.  An item of one word has none.
    """
    words = items.select(F.col(item_column).alias("item"), _words(F.col(text_column)).alias("words"))
    by_size = F.when(F.size("words") >= SHINGLE_WORDS, _shingle_hashes("words"))
    for size in _SHORT:
        by_size = by_size.when(F.size("words") == size, _shingle_hashes("words", size))
    hashes = words.select(
        "item", F.least(F.size("words"), F.lit(SHINGLE_WORDS)).alias("length"), F.array_sort(F.array_distinct(by_size)).alias("hashes")
    )
    n = F.size("hashes")
    return hashes.filter(n > 0).select(
        "item", "length", F.explode(F.slice("hashes", F.lit(1), n - F.ceil(share * n).cast("int") + 1)).alias("hash")
    )


def contained_items(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", share: float = SHARE,
) -> DataFrame:
    """(<id>, item_id, containment): the items of which a document has at least ``share`` of the five-word shingles.

    Words are compared in lower case and without punctuation; in scripts
    without blanks every character is a word.  An item of two to four words
    is found where a document has them in a row, and one of a single word is
    not searched.  Null texts match nothing.  Repeated rows are reported
    once; of different texts with the same id the best match counts.
    """
    found = _contained(docs, items, id_column, text_column, item_column, share)
    return found.groupBy(F.col("id").alias(id_column), F.col("item").alias("item_id")).agg(F.max("containment").alias("containment"))


def _contained(docs: DataFrame, items: DataFrame, id_column: str, text_column: str, item_column: str, share: float) -> DataFrame:
    """(id, version, item, containment) of every document, told apart by id and text, and the items in it."""
    sketches = materialize(item_sketches(items, item_column, "text", share), "item_sketches")
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version"), F.col(text_column).alias("text"))
    # At most a few numbers: the lengths under five words that items have.
    short = [r.length for r in sketches.filter(F.col("length") < SHINGLE_WORDS).select("length").distinct().collect()]
    hashes = F.flatten(F.array(*(_shingle_hashes("words", size) for size in [SHINGLE_WORDS, *sorted(short)])))
    words = texts.select("id", "version", _words(F.col("text")).alias("words"))
    pairs = words.select("id", "version", F.explode(hashes).alias("hash")).join(sketches, "hash")
    pairs = materialize(pairs.select("id", "version", "item").distinct(), "contamination_candidates")
    tests = items.select(F.col(item_column).alias("item"), _words(F.col("text")).alias("item_words")).select(
        "item", F.array_join("item_words", " ").alias("sequence"), _shingles("item_words").alias("item_shingles")
    )
    suspects = pairs.groupBy(F.col("id").alias("_id"), F.col("version").alias("_version")).agg(F.collect_set("item").alias("items"))
    in_row = F.concat(F.lit(" "), "sequence", F.lit(" "))
    share_of = F.when(F.size("item_shingles") > 0, F.size(F.array_intersect("item_shingles", "shingles")) / F.size("item_shingles"))
    return (
        texts.join(suspects, F.col("id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")))
        .select("id", "version", "items", _words(F.col("text")).alias("words"))
        .select(
            "id", "version", _shingles("words").alias("shingles"), F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).alias("all_words"),
            F.explode("items").alias("item"),
        )
        .join(tests, "item")
        .select("id", "version", "item", share_of.otherwise(F.col("all_words").contains(in_row).cast("double")).alias("containment"))
        .filter(F.col("containment") >= share)
    )


def remove_contaminated(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", share: float = SHARE,
) -> DataFrame:
    """``docs`` without the documents that contain a test item; columns and other rows as they were.

    Another text with the same id, or without one, is another document and stays.
    """
    found = _contained(docs, items, id_column, text_column, item_column, share)
    hit = found.select(F.col("id").alias("_hit"), F.col("version").alias("_hit_version")).distinct()
    same = docs[id_column].eqNullSafe(hit["_hit"]) & (F.xxhash64(docs[text_column]) == hit["_hit_version"])
    return docs.join(hit, same, "left_anti")
