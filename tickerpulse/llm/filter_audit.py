"""What document filters remove, in every order in which they could run.

A filter that runs late looks harmless, since others have removed its
failures already.  The audit finds every document's failures once, counts
the combinations per part of the corpus, and derives from them what each
filter removes at each place of each order.

Exact copies of an earlier document are found by a left-semi join on the
hash of the text, the exact text and a smaller id.  The right side has one
row per text that occurs more than once, so a document meets one candidate
whatever the number of copies.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.session import materialize

#: Words are runs between ASCII white space.
_WORD = r"[^\x20\x09-\x0D]+"

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2


def text_failures(text: Column) -> dict[str, Column]:
    """Failure conditions of a text by filter letter.

    A: too few words; B: too few distinct words among them; C: too many
    capitals A-Z; D: a character of markup or program code.
    """
    words = F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))
    return {
        "A": F.size(words) < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITAL_PERCENT * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def later_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (id, hash, text, ...) whose text a row with a smaller id has too.

    Spark broadcasts the repeated texts if their table is small; otherwise
    adaptive execution splits the rows of a text with very many copies.
    """
    repeated = docs.groupBy("hash", "text").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    repeated = materialize(repeated.filter("n > 1").drop("n"), "repeated_texts")
    same = (docs["hash"] == repeated["hash"]) & (docs["text"] == repeated["text"]) & (repeated["first_id"] < docs["id"])
    return docs.join(repeated, same, "left_semi")


def failure_counts(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "source") -> DataFrame:
    """(part, failures, documents, good, toxic): documents per part and combination of failed filters.

    Bit i of ``failures`` stands for the i-th letter of A to E, where E is a
    copy of a document with a smaller id.  ``good`` and ``toxic`` count
    documents that ``labels`` (id, quality, toxic) marks as such; one mark
    is enough if labels repeat.  A null text is an empty one, a null part
    the empty name.  Rows with a null id are documents, but no copies.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(part_column), F.lit("")).alias("part"),
        F.xxhash64(text).alias("hash"), text.alias("text"),
    )
    bits = sum(F.when(fails, F.lit(1 << i)).otherwise(0) for i, fails in enumerate(text_failures(F.col("text")).values()))
    own = rows.select("id", "part", "hash", bits.alias("failure"), F.lit(1).alias("row"))
    copies = later_copies(rows).select("id", "part", "hash", F.lit(1 << 4).alias("failure"), F.lit(0).alias("row"))
    # Rows that agree in id, part and text fail alike.
    failed = own.unionByName(copies).groupBy("id", "part", "hash").agg(F.bit_or("failure").alias("failures"), F.sum("row").alias("n"))
    marks = labels.groupBy(F.col(id_column).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    return failed.join(marks, "id", "left").groupBy("part", "failures").agg(
        F.sum("n").alias("documents"),
        F.coalesce(F.sum(F.col("n") * F.col("good")), F.lit(0)).alias("good"),
        F.coalesce(F.sum(F.col("n") * F.col("toxic")), F.lit(0)).alias("toxic"),
    )


def audit_orders(counts: DataFrame, letters: str = "ABCDE") -> DataFrame:
    """Per part, order of the filters and step: what the filter at that step removes and what it leaves.

    ``kept`` documents are left after the step and ``removed`` go in it;
    ``redundant`` fail its filter but went earlier, ``unique_fails`` fail no
    other filter.  ``good_lost`` and ``toxic_lost`` are removed documents
    with that label, ``shapley`` what the filter removes over all orders
    together.  Every part has a row for each step of each order.
    """
    every = (1 << len(letters)) - 1

    def passing(column: str) -> Column:
        """Per set of filters, the documents that pass all of them."""
        sums = [F.sum(F.when(F.col("failures").bitwiseAND(s) == 0, F.col(column)).otherwise(0)) for s in range(every + 1)]
        return F.array(*sums).alias(column)

    steps = [
        (order, step, before, 1 << letters.index(order[step - 1]))
        for order in map("".join, permutations(letters))
        for step in range(1, len(letters) + 1)
        for before in [sum(1 << letters.index(x) for x in order[: step - 1])]
    ]
    # One literal row of text holds all steps; a literal per value would make the plan thousands of nodes large.
    listed = F.from_json(
        F.lit("[" + ",".join(f'{{"filter_order":"{o}","step":{s},"before":{b},"own":{f}}}' for o, s, b, f in steps) + "]"),
        "array<struct<filter_order: string, step: int, before: int, own: int>>",
    )
    passed = counts.groupBy("part").agg(passing("documents"), passing("good"), passing("toxic"))
    placed = passed.select("*", F.inline(listed))
    before, own = F.col("before"), F.col("own")

    def removed(column: str) -> Column:
        return F.get(column, before) - F.get(column, before.bitwiseOR(own))

    fails = F.get("documents", F.lit(0)) - F.get("documents", own)
    measured = placed.select(
        "part", "filter_order", "step", "own",
        F.get("documents", before.bitwiseOR(own)).alias("kept"),
        removed("documents").alias("removed"),
        (fails - removed("documents")).alias("redundant"),
        (F.get("documents", F.lit(every) - own) - F.get("documents", F.lit(every))).alias("unique_fails"),
        removed("good").alias("good_lost"),
        removed("toxic").alias("toxic_lost"),
    )
    return measured.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")


def filter_audit(docs: DataFrame, labels: DataFrame, **columns: str) -> DataFrame:
    """The audit of the five filters over all ``docs``; see :func:`failure_counts` and :func:`audit_orders`."""
    return audit_orders(failure_counts(docs, labels, **columns))
