"""Learned models: held-out quality and coverage of the predictions."""

from __future__ import annotations

import json

from pyspark.sql import Observation
from pyspark.sql import functions as F

from tickerpulse.operators import models as ML
from tickerpulse.plans import queries as Q
from tickerpulse.session import warehouse_dir


def test_sentiment_classifier_beats_majority(spark, sf001):
    preds = Q.sentiment_classifier(spark, sf001)
    meta = json.loads(spark.read.text(warehouse_dir(spark, "models/sentiment_classifier", sf001) + "/metadata").first()[0])
    assert meta["holdout_accuracy"] >= 0.55
    assert meta["holdout_accuracy"] > meta["majority_share"]
    assert "trained_at" in meta
    with_text = Q.tweets_latest_version(spark, sf001).filter(F.col("text").isNotNull()).count()
    rows = preds.collect()
    assert len(rows) == with_text == len({r.id for r in rows})
    assert {r.label for r in rows} <= {"positive", "negative", "neutral"}
    assert all(0.0 <= r.confidence <= 1.0 for r in rows)


def test_direction_model_scores_every_row(spark, sf001):
    scored = Q.return_direction_model(spark, sf001)
    n = Q.daily_returns(spark, sf001).filter(F.col("daily_return").isNotNull()).join(
        Q._spy_calendar(spark, sf001), "date"
    ).count()
    rows = scored.collect()
    assert len(rows) == n
    assert {r.split for r in rows} == {"train", "test"}
    assert all(0.0 <= r.prob_up <= 1.0 for r in rows)


def test_direction_model_scores_after_observed_jobs(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    features = spark.range(1, 21).selectExpr(
        "'SPY' symbol", "date_add(date'2024-01-01', int(id)) date", "int(id) pos", "id % 3 - 1D daily_return", "id + 0D tweets",
        "id % 2 + 0D tweet_sentiment", "1D posts", "0D post_sentiment", "0D mentions", "if(id < 20, id % 2 + 0D, null) up_next",
    )
    _, scored = ML.train_direction_model(features)
    assert [r.predicted_up for r in scored.orderBy("date").collect()] == [i % 2 == 1 for i in range(1, 21)]
