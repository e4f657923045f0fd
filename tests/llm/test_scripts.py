"""Corpus operators on scripts without blanks, rare letters and short items.  All texts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickerpulse.llm import decontamination as DC
from tickerpulse.llm import language_spans as LS
from tickerpulse.llm import quality_ranking as QR


def test_short_and_unspaced_benchmark_items_are_found(spark):
    items = spark.createDataFrame(
        [(1, "Name the largest moon"), (2, "水在海平面的沸点是多少度"), (3, "moon"), (4, None), (5, "What is it?")], "item_id long, text string"
    )
    docs = spark.createDataFrame([
        (1, "Quiz: name the LARGEST moon, now"), (2, "name the moon that is largest"), (3, "问题：水在海平面的沸点是多少度？答案"), (4, "水在山上"), (5, None),
        (6, "so what is it"), (7, "somewhat is it"),
    ], "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.containment) for r in DC.contained_items(docs, items).collect()}
    assert found == {(1, 1, 1.0), (3, 2, 1.0), (6, 5, 1.0)}
    assert {r.doc_id for r in DC.remove_contaminated(docs, items).collect()} == {2, 4, 5, 7}


def test_letters_beyond_the_basic_plane(spark):
    docs = spark.createDataFrame([("hello there", "en"), ("bonjour à tous", "fr")], "text string, lang string")
    model = LS.train(docs)
    # A musical clef is no letter; letters of the Adlam script are.
    texts = spark.createDataFrame([(1, "\U0001d11e"), (2, "\U0001e900\U0001e901"), (3, "hello")], "id int, text string")
    got = {r.id: r.found for r in texts.select("id", LS.identify(F.col("text"), model).alias("found")).collect()}
    assert got[1].lang == LS.UNDETERMINED and got[1].score == 0
    assert got[2].lang in ("en", "fr") and got[3].lang == "en"


def test_no_language_known_gives_undetermined(spark):
    docs = spark.createDataFrame([("hello", None), (None, None)], "text string, lang string")
    for rows in (docs, docs.limit(0)):
        found = docs.select(LS.identify(F.col("text"), LS.train(rows)).alias("found")).collect()
        assert [(r.found.lang, r.found.score, r.found.spans) for r in found] == [(LS.UNDETERMINED, 0.0, [])] * 2


def test_quality_cut_leaves_out_the_share_labelled_bad(spark):
    worths = spark.range(1000).select((F.col("id") / 10).alias("worth"), (F.col("id") % 4 > 0).cast("int").alias("good"))
    assert QR._cut(worths) == 25.0
    assert QR._cut(worths.withColumn("good", F.lit(1))) == 0.0 and QR._cut(worths.withColumn("good", F.lit(0))) == 99.9
