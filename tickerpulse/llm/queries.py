"""Named queries over the documents, pages and benchmark tables of a folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.llm import (
    decontamination,
    filter_audit,
    language_spans,
    line_windows,
    mixing,
    page_templates,
    quality_ranking,
    repeated_passages,
    simhash,
    vector_codes,
    warc_files,
)
from tickerpulse.session import materialize, scratch_dir
from tickerpulse.sources.tables import load_table


def _fold(folds: int) -> Column:
    """A fixed fold of every document: crc32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = load_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    model = language_spans.train(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_spans.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = page_templates.main_text(load_table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def repeated_passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages that an earlier document has too, by document and character position."""
    return repeated_passages.repeated_spans(load_table(spark, sf_dir, "documents")).drop("version")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    docs = load_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = load_table(spark, sf_dir, "labels")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    ranking = quality_ranking.train(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), ranking.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality_ranking.THRESHOLD).cast("int"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document after removal of three-line windows that an earlier place in the corpus has."""
    docs = load_table(spark, sf_dir, "documents").select("doc_id", "text")
    return line_windows.remove_repeated_lines(docs)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(load_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of its shingles that they have."""
    return decontamination.contained_items(load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "benchmark"))


#: Weights of the sources in code-point order, repeating.
SOURCE_WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of the words at hand.
MIX_BUDGET = 1.5


def source_weights(docs: DataFrame) -> DataFrame:
    """(source, weight): 3, 1, 2, 3, 1, 2, ... over the sources in code-point order, the null source last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*map(F.lit, SOURCE_WEIGHTS))
    return docs.select("source").distinct().select("source", F.get(weights, place % len(SOURCE_WEIGHTS)).alias("weight"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of 150% of all words takes."""
    docs = load_table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    plan = mixing.plan_mix(docs, source_weights(docs), MIX_BUDGET)
    rows = plan.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return rows.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("takes")).alias("taken"), "source"
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every web page to archives, equal pages once, and report what the archives hold."""
    pages = load_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    index = warc_files.write_archives(pages, scratch_dir(spark, "archives"), dt.datetime.now(dt.timezone.utc))
    return warc_files.read_records(index, with_payload=False).select(
        F.col("page").cast("bigint").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        "record_type", F.col("refers_to").cast("bigint").alias("refers_to"),
    )


def filter_order_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each of five document filters removes per source, in every order of the filters."""
    docs = load_table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    return filter_audit.filter_audit(docs, load_table(spark, sf_dir, "labels"))


def compressed_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """An eight-byte code for every usable embedding, with its error and the error of its label's vectors together."""
    vectors = load_table(spark, sf_dir, "embeddings").select("vec_id", "embedding", "label")
    books = vector_codes.learn_codebooks(vectors)
    coded = materialize(vector_codes.encode(vectors, books), "vector_codes")
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum(F.col("error").cast("decimal(19,0)")).alias("total"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error",
        F.least("total", F.lit(vector_codes.LONG_MAX)).cast("bigint").alias("label_error"),
        F.lit(books.sha256()).alias("codebooks_sha256"),
    )
