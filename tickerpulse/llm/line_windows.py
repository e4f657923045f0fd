"""Line de-duplication over windows of three consecutive lines.

A single repeated line is often innocent; three in a row rarely are.  Every
run of three non-blank lines is hashed, repeated runs are found over the
whole corpus, and every occurrence but the first is removed by merging the
lines that the later occurrences cover.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.session import materialize

LINES = 3


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def windows(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, version, first, last, hash, check): one row per window of three lines.

    ``first`` and ``last`` are line numbers from 0.  Lines are compared
    without leading and trailing blanks, and blank lines are passed over.  A
    text with one or two lines is one window.  ``version`` tells apart texts
    that carry the same id.
    """
    numbered = F.filter(
        F.transform(_lines(F.col(text_column)), lambda line, i: F.struct(i.alias("at"), F.trim(line).alias("line"))),
        lambda x: x["line"] != "",
    )
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version"), numbered.alias("lines"))

    def window(i: Column) -> Column:
        inside = [F.get("lines", i + k) for k in range(LINES)]
        text = [x["line"] for x in inside]
        return F.struct(
            inside[0]["at"].alias("first"), F.coalesce(*(x["at"] for x in reversed(inside))).alias("last"),
            F.xxhash64(*text).alias("hash"), F.hash(*text).alias("check"),
        )

    starts = F.sequence(F.lit(0), F.greatest(F.size("lines") - LINES, F.lit(0)))
    return rows.filter(F.size("lines") > 0).select("id", "version", F.inline(F.transform(starts, window)))


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, version, lines): numbers of the lines to remove, for the texts that have any.

    The first occurrence is that of the least id (null before all others),
    then of the least line number.  A later occurrence that overlaps it in
    the same text loses only the lines beyond it, so every line that occurs
    anywhere still occurs once.
    """
    found = windows(docs, id_column, text_column)
    place = F.struct("id", "version", "first", "last")
    first = found.groupBy("hash", "check").agg(F.min(place).alias("kept"), F.max(place).alias("other"))
    # Written out, so that Spark can split the join where one passage has a large part of all windows.
    first = materialize(first.filter(~F.col("kept").eqNullSafe(F.col("other"))).drop("other"), "first_windows")
    later = found.join(first, ["hash", "check"]).filter(~place.eqNullSafe(F.col("kept")))
    same = F.col("id").eqNullSafe(F.col("kept.id")) & (F.col("version") == F.col("kept.version"))
    start = F.when(same, F.greatest("first", F.col("kept.last") + 1)).otherwise(F.col("first"))
    covered = later.select("id", "version", start.alias("first"), "last").filter(F.col("first") <= F.col("last"))
    return covered.groupBy("id", "version").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last"))))).alias("lines")
    )


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without later occurrences of repeated three-line windows, and with ``removed_lines``.

    ``removed_lines`` holds the line numbers, from 0, that the text lost;
    it is empty for untouched texts, which stay as they are to the byte.  A
    text that loses all its lines becomes empty; a null text stays null.
    Repeated rows (same id and text) count as one document and are treated
    alike.  A column named ``removed_lines`` in ``docs`` is replaced.
    """
    gone = repeated_lines(docs, id_column, text_column).select(
        F.col("id").alias("_gone_id"), F.col("version").alias("_gone_version"), F.col("lines").alias("_gone_lines")
    )
    match = docs[id_column].eqNullSafe(gone["_gone_id"]) & (F.xxhash64(docs[text_column]) == gone["_gone_version"])
    left = F.filter(_lines(F.col(text_column)), lambda line, i: ~F.array_contains("_gone_lines", i))
    return (
        docs.join(gone, match, "left")
        .withColumn(text_column, F.when(F.col("_gone_lines").isNull(), F.col(text_column)).otherwise(F.array_join(left, "\n")))
        .withColumn("removed_lines", F.coalesce("_gone_lines", F.array().cast("array<int>")))
        .drop("_gone_id", "_gone_version", "_gone_lines")
    )
