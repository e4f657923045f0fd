"""Learned predictors: tweet sentiment and next-day return direction.

Both are Spark ML pipelines, so feature extraction, training and scoring
run distributed; the only values brought back to the driver are a handful
of evaluation metrics.  Hold-out splits are drawn from a hash of the key,
not a random stream, so a recomputed partition keeps the same split.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.functions import cashtags, word_tokens
from tickerpulse.operators.calendar import align_to_trading_day, calendar_positions
from tickerpulse.session import scratch_dir


@dataclass(frozen=True)
class TrainedModel:
    """A fitted pipeline with its evaluation, and where it was saved."""

    model: PipelineModel
    metrics: dict
    location: str | None


def _holdout(key: str, fraction: float, seed: int):
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(10_000)) < F.lit(int(fraction * 10_000))


def _fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """The fitted pipeline, saved and loaded again, which leaves out its training summary.

    The summary of a two-class model refers to the session.  Scoring sends the
    model to the tasks, and a session in which any job has observed its rows
    cannot be sent.
    """
    path = scratch_dir(train.sparkSession, "fitted_model")
    pipeline.fit(train).write().save(path)
    return PipelineModel.load(path)


def tweet_sentiment_features(current_tweets: DataFrame, tweet_scores: DataFrame) -> DataFrame:
    """Tweets with text, with their word tokens and lexicon score columns."""
    return (
        current_tweets.filter(F.col("text").isNotNull())
        .select("id", "text")
        .join(tweet_scores.select("id", "matched", "sentiment"), "id", "left")
        .select(
            "id",
            word_tokens("text").alias("words"),
            F.coalesce("sentiment", F.lit(0.0)).alias("lex_sentiment"),
            F.coalesce("matched", F.lit(0)).cast("double").alias("lex_matched"),
        )
    )


def train_sentiment_classifier(
    features: DataFrame,
    consensus: DataFrame,
    holdout: float = 0.2,
    seed: int = 7,
    num_features: int = 1 << 14,
) -> TrainedModel:
    """Fit a multinomial logistic regression on hand-labelled tweets.

    ``consensus`` holds (tweet_id, label).  A hash-chosen ``holdout`` share
    of the labelled tweets is kept out of training; the metrics report the
    accuracy there and the share of its most common label.
    """
    labelled = consensus.filter(F.col("label").isNotNull()).select(F.col("tweet_id").alias("id"), "label").join(
        features, "id"
    )
    held = _holdout("id", holdout, seed)
    train, test = labelled.filter(~held), labelled.filter(held)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="keep"),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="tfidf"),
            VectorAssembler(inputCols=["tfidf", "lex_sentiment", "lex_matched"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label_idx", family="multinomial",
                               maxIter=60, regParam=0.05, elasticNetParam=0.0, tol=1e-5),
        ]
    )
    model = _fit(pipeline, train)
    scored = model.transform(test)
    m = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label_idx")).cast("double")).alias("accuracy"),
    ).first()
    top = test.groupBy("label").count().orderBy(F.col("count").desc(), "label").first()
    metrics = {
        "holdout_rows": int(m["n"]),
        "holdout_accuracy": float(m["accuracy"]) if m["accuracy"] is not None else None,
        "majority_share": (top["count"] / m["n"]) if top is not None and m["n"] else None,
    }
    return TrainedModel(model, metrics, None)


def save_model(trained: TrainedModel, location: str, trained_at: dt.datetime) -> TrainedModel:
    """Save the pipeline under ``<location>/model`` and its metadata under ``<location>/metadata``.

    The metadata (training time and evaluation metrics) is one JSON record.
    """
    trained.model.write().overwrite().save(f"{location}/model")
    meta = dict(trained.metrics, trained_at=trained_at.isoformat())
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(meta),)], "metadata string").write.mode("overwrite").text(
        f"{location}/metadata"
    )
    return TrainedModel(trained.model, meta, location)


def predict_sentiment(trained: TrainedModel, features: DataFrame) -> DataFrame:
    """(id, label, confidence) for every tweet: the most probable class and its probability."""
    indexer = trained.model.stages[0]
    scored = trained.model.transform(features)
    to_label = IndexToString(inputCol="prediction", outputCol="label", labels=indexer.labels)
    out = to_label.transform(scored)
    return out.select(
        "id", "label", F.array_max(vector_to_array("probability")).alias("confidence")
    )


def direction_features(
    returns: DataFrame,
    calendar: DataFrame,
    scored_tweets: DataFrame,
    scored_posts: DataFrame,
    current_tweets: DataFrame,
) -> DataFrame:
    """Per symbol and trading date: social features, today's return, and tomorrow's direction.

    Social activity is aligned to trading dates (exchange-local date, next
    trading day); cashtag mentions of the symbol count on the same date.
    """
    pos = calendar_positions(calendar)
    t = align_to_trading_day(scored_tweets, calendar).groupBy(F.col("trading_date").alias("date")).agg(
        F.count(F.lit(1)).alias("tweets"), F.avg("sentiment").alias("tweet_sentiment")
    )
    p = align_to_trading_day(scored_posts, calendar).groupBy(F.col("trading_date").alias("date")).agg(
        F.count(F.lit(1)).alias("posts"), F.avg("sentiment").alias("post_sentiment")
    )
    mentions = (
        align_to_trading_day(current_tweets.select("created_ts", F.explode(cashtags("text")).alias("symbol")), calendar)
        .groupBy("symbol", F.col("trading_date").alias("date"))
        .agg(F.count(F.lit(1)).alias("mentions"))
    )
    nxt = Window.partitionBy("symbol").orderBy("date")
    base = returns.filter(F.col("daily_return").isNotNull()).withColumn(
        "next_return", F.lead("daily_return").over(nxt)
    )
    joined = (
        base.join(pos, "date")
        .join(t, "date", "left")
        .join(p, "date", "left")
        .join(mentions, ["symbol", "date"], "left")
    )
    return joined.select(
        "symbol",
        "date",
        "pos",
        "daily_return",
        F.coalesce("tweets", F.lit(0)).cast("double").alias("tweets"),
        F.coalesce("tweet_sentiment", F.lit(0.0)).alias("tweet_sentiment"),
        F.coalesce("posts", F.lit(0)).cast("double").alias("posts"),
        F.coalesce("post_sentiment", F.lit(0.0)).alias("post_sentiment"),
        F.coalesce("mentions", F.lit(0)).cast("double").alias("mentions"),
        F.when(F.col("next_return").isNotNull(), (F.col("next_return") > 0).cast("double")).alias("up_next"),
    )


DIRECTION_FEATURES = ("daily_return", "tweets", "tweet_sentiment", "posts", "post_sentiment", "mentions")


def train_direction_model(features: DataFrame, test_share: float = 0.2) -> tuple[TrainedModel, DataFrame]:
    """Logistic regression of tomorrow's direction, trained on the earlier dates.

    The last ``test_share`` of calendar positions is the test period, so
    the model is always evaluated on days after those it learned from.
    Returns the model and every row scored, with its split.
    """
    last = features.agg(F.max("pos")).scalar()
    is_test = F.col("pos") > last * F.lit(1 - test_share)
    rows = features.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train")))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(DIRECTION_FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="up_next", maxIter=100, regParam=0.1),
        ]
    )
    train = rows.filter((F.col("split") == "train") & F.col("up_next").isNotNull())
    model = _fit(pipeline, train)
    scored = model.transform(rows).withColumn("prob_up", vector_to_array("probability")[1])
    m = scored.filter((F.col("split") == "test") & F.col("up_next").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(((F.col("prob_up") > 0.5).cast("double") == F.col("up_next")).cast("double")).alias("accuracy"),
        F.avg("up_next").alias("up_share"),
    ).first()
    metrics = {"test_rows": int(m["n"]), "test_accuracy": m["accuracy"], "test_up_share": m["up_share"]}
    out = scored.select(
        "symbol",
        "date",
        *DIRECTION_FEATURES,
        "prob_up",
        (F.col("prob_up") > 0.5).alias("predicted_up"),
        (F.col("up_next") == 1.0).alias("actual_up"),
        "split",
    )
    return TrainedModel(model, metrics, None), out
