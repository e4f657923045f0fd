"""Mixing sources to target weights by capped water-filling.

Every source asks for a share of a word budget by its weight, but no source
is repeated more than ``max_epochs`` times; what a capped source cannot take
goes to the others by weight until every target fits.  A target of 1.4 times
a source's size then means every document once and a seeded sample of 40% of
the words once more.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.session import materialize

MAX_EPOCHS = 2.0
#: Documents whose extra repetition is decided in one task.
GROUP_DOCUMENTS = 1_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null and blank texts."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def water_fill(sources: DataFrame, budget: Column, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``: its part of ``budget``.

    With a common level per unit of weight, a source gets weight * level or
    its cap, whichever is less.  In the order in which sources reach their
    caps, the level is the highest of "what is left over the weight that is
    left".  The window holds one row per source.
    """
    cap = F.col("source_size") * F.lit(max_epochs)
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.withColumn("level", (budget - before) / open_weight)
    level = F.max("level").over(Window.partitionBy())
    return levels.withColumn("target", F.least(cap, F.col("weight") * level)).drop("level")


def _extra(part: pd.DataFrame) -> pd.DataFrame:
    """Choose documents that together have ``fraction`` of the words, largest first.

    The running deficit decides with a seeded draw per document, so the
    error left at the end is no more than the smallest documents.
    """
    part = part.sort_values(["words", "draw", "id"], ascending=False)
    owed, chosen = 0.0, np.zeros(len(part), bool)
    fraction = float(part["fraction"].iat[0]) if len(part) else 0.0
    for i, (words, draw) in enumerate(zip(part["words"].tolist(), part["draw"].tolist())):
        owed += fraction * words
        if fraction > 0 and owed > draw * words:
            owed -= words
            chosen[i] = True
    return part.assign(takes=part["whole"] + chosen)[["id", "source", "size", "copies", "source_size", "target", "takes"]]


def plan_mix(
    docs: DataFrame, weights: DataFrame, budget_share: float, max_epochs: float = MAX_EPOCHS, seed: int = 0,
    id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
) -> DataFrame:
    """(id, source, size, copies, source_size, target, takes): how often the mix takes each document.

    ``weights`` has one row (source, weight) per source; the budget is
    ``budget_share`` of all words.  The null source is a source like any
    other.  ``copies`` counts repeated rows, which are taken alike.  The same
    input and seed give the same mix however the rows are partitioned.
    """
    sizes = materialize(
        docs.groupBy(
            F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size")
        ).agg(F.count(F.lit(1)).alias("copies")),
        "mix_sizes",
    )
    words = F.col("size") * F.col("copies")
    totals = sizes.groupBy("source").agg(F.sum(words).alias("source_size"), F.count(F.lit(1)).alias("documents"))
    named = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
    totals = totals.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    budget = F.sum("source_size").over(Window.partitionBy()) * F.lit(budget_share)
    targets = materialize(
        water_fill(totals.withColumn("budget", budget), F.col("budget"), max_epochs).drop("budget", "weight"), "mix_targets"
    )
    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    spread = F.xxhash64(F.lit(seed), "id", "size")
    planned = (
        sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .select(
            "id", "source", "size", "copies", "source_size", "target", words.alias("words"),
            F.floor(epochs).alias("whole"), (epochs - F.floor(epochs)).alias("fraction"),
            (F.pmod(F.xxhash64(spread), F.lit(1 << 30)) / F.lit(1 << 30)).alias("draw"),
            F.pmod(spread, F.ceil(F.col("documents") / GROUP_DOCUMENTS)).alias("group"),
        )
    )
    kinds = dict(sizes.dtypes)
    return planned.groupBy("source", "group").applyInPandas(
        _extra,
        f"id {kinds['id']}, source {kinds['source']}, size bigint, copies bigint, source_size bigint, target double, takes bigint",
    )


def mix(docs: DataFrame, weights: DataFrame, budget_share: float, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", **plan) -> DataFrame:
    """The mixed documents: every row as often as planned, with ``repetition`` counting from 1.

    Empty tables give an empty mix.  Documents of sources without a weight
    are left out.
    """
    takes = plan_mix(docs, weights, budget_share, id_column=id_column, text_column=text_column, source_column=source_column, **plan)
    takes = takes.filter("takes > 0").select(
        F.col("id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("takes").alias("_takes")
    )
    same = (
        docs[id_column].eqNullSafe(takes["_id"]) & docs[source_column].eqNullSafe(takes["_source"])
        & (word_count(docs[text_column]) == takes["_size"])
    )
    return docs.join(takes, same).withColumn("repetition", F.explode(F.sequence(F.lit(1), F.col("_takes").cast("int")))).drop(
        "_id", "_source", "_size", "_takes"
    )
