"""A training corpus from raw documents: five stages, each written out before the next reads it.

Language identification drops documents without a clear main language, line
de-duplication removes repeated passages, near-duplicate groups shrink to
one document, documents that contain benchmark items go, and the rest is
mixed to the target weights of its sources.  Documents are told apart by id and
text: different texts that share an id, or have none, each take their own way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm import decontamination, language_spans, line_windows, mixing, queries, simhash
from tickerpulse.session import materialize
from tickerpulse.sources.tables import load_table

#: The main language must have at least this share of a document's letters.
MIN_LANGUAGE_SHARE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in which no language has half of the letters.

    If no document names its language, none can be told from another, and
    every document with letters stays.
    """
    model = language_spans.train(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language_spans.identify(F.col("text"), model)
    clear = (found["lang"] != language_spans.UNDETERMINED) & (found["score"] >= MIN_LANGUAGE_SHARE)
    return docs.filter(clear)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated three-line windows, and the documents that have nothing else."""
    left = line_windows.remove_repeated_lines(docs)
    something = (F.size("removed_lines") == 0) | F.col("text").rlike(r"\S")
    return left.filter(something).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every near-duplicate group."""
    return simhash.keep_first(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.remove_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents so that their sources have the target weights."""
    return mixing.mix(docs, queries.source_weights(docs), queries.MIX_BUDGET)


STAGES = [
    ("language identification", identify_language),
    ("line de-duplication", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; every stage but the last is written to the shared checkpoint folder."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
