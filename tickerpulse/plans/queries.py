"""Named queries over a folder of landed tables.

Each function takes a session and the folder holding the tables
(``<base_dir>/<table>.parquet``) and returns a DataFrame; nothing is
collected.  They set the session zone to UTC, since every time in the data
is a UTC instant.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions import fetch_stamp, snapshot_name
from tickerpulse.operators import approx as AP
from tickerpulse.operators import calendar as CAL
from tickerpulse.operators import correlation as CO
from tickerpulse.operators import documents as DO
from tickerpulse.operators import graph as G
from tickerpulse.operators import landing as L
from tickerpulse.operators import marts as MA
from tickerpulse.operators import models as ML
from tickerpulse.operators import quality as Q
from tickerpulse.operators import quotes as QT
from tickerpulse.operators import replay as RP
from tickerpulse.operators import sentiment as SE
from tickerpulse.operators import social as SO
from tickerpulse.operators import studies as ST
from tickerpulse.operators import timeseries as TS
from tickerpulse.operators import versions as V
from tickerpulse.plans import jobs
from tickerpulse.session import materialize, scratch_dir, use_utc, warehouse_dir
from tickerpulse.sources import archive as AR
from tickerpulse.sources import load_table
from tickerpulse.sources.collections import overwrite_collection, read_json_snapshots, write_json_snapshot


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, base_dir, name)


# --- cleaning jobs -----------------------------------------------------------


def quotes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the quote job into the warehouse and return the bars table it wrote."""
    result = jobs.run_quotes_job(spark, _table(spark, base_dir, "quote_files"), warehouse_dir(spark, "quotes", base_dir))
    return spark.read.parquet(result.output)


def tweets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the tweet job into the warehouse and return the processed tweets it wrote."""
    result = jobs.run_tweets_job(spark, _table(spark, base_dir, "raw_tweets"), warehouse_dir(spark, "tweets", base_dir))
    return spark.read.parquet(result.output)


def posts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the post job into the warehouse and return the processed posts it wrote."""
    result = jobs.run_posts_job(spark, _table(spark, base_dir, "raw_posts"), warehouse_dir(spark, "posts", base_dir))
    return spark.read.parquet(result.output)


def validate_quote_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status, symbol and entry count of every landed quote response."""
    return QT.validate_quote_payloads(_table(spark, base_dir, "quote_files")).select(
        "file_id", "file_name", "status", "symbol", "entries"
    )


def latest_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten newest bars of the quote job's output."""
    return QT.latest_bars(QT.quote_bars(_table(spark, base_dir, "quote_files")))


def quarantine_bad_tweets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw tweet rows set aside, with their first failing reason."""
    return Q.quarantine_bad_tweets(_table(spark, base_dir, "raw_tweets"))


def quarantine_bad_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw post rows set aside, with their first failing reason."""
    return Q.quarantine_bad_posts(_table(spark, base_dir, "raw_posts"))


# --- current versions ----------------------------------------------------------


def bars_latest_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current bar per (symbol, date); the base of the market analytics."""
    return V.bars_latest_version(QT.bars_with_fetch(_table(spark, base_dir, "quote_files")))


def _bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current bars without the account of their fetches, from one pass over the responses."""
    return V.bars_latest_version(QT.bars_with_fetch(_table(spark, base_dir, "quote_files")), QT.BAR_COLUMNS)


def tweets_latest_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current record per tweet id; the base of the social analytics."""
    return V.tweets_latest_version(_table(spark, base_dir, "raw_tweets"))


def posts_latest_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current record per forum post id."""
    return V.posts_latest_version(_table(spark, base_dir, "raw_posts"))


def bar_revision_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct version of each daily bar with its validity interval."""
    return V.bar_revision_history(QT.bars_with_fetch(_table(spark, base_dir, "quote_files")))


def tweet_metric_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retweets and likes at each tweet's first and last fetch."""
    return V.tweet_metric_growth(_table(spark, base_dir, "raw_tweets"))


def post_engagement_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score and comments at each post's first and last listing."""
    return V.post_engagement_growth(_table(spark, base_dir, "raw_posts"))


def bar_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current bars with missing or inconsistent values."""
    return Q.bar_quality_report(_bars(spark, base_dir))


# --- market time series ------------------------------------------------------


def daily_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close-to-close daily return per symbol over current bars."""
    return TS.daily_returns(_bars(spark, base_dir))


def moving_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """20- and 50-day simple moving averages of close."""
    return TS.moving_averages(_bars(spark, base_dir))


def rolling_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annualised 20-day rolling volatility of daily returns."""
    return TS.rolling_volatility(daily_returns(spark, base_dir))


def weekly_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current daily bars resampled into Monday-based weeks."""
    return TS.resample_bars(_bars(spark, base_dir), "week")


def monthly_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current daily bars resampled into calendar months."""
    return TS.resample_bars(_bars(spark, base_dir), "month")


def volume_spikes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days with volume above three times the trailing 20-day mean."""
    return TS.volume_spikes(_bars(spark, base_dir))


def quote_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trading days missing from each symbol's history, against the SPY calendar."""
    return TS.quote_coverage_gaps(_materialized_bars(spark, base_dir))


def symbol_universe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue of every fetched symbol."""
    files = _table(spark, base_dir, "quote_files")
    validated = QT.validate_quote_payloads(files).withColumn("fetched_at", fetch_stamp("file_name"))
    return TS.symbol_universe(validated, _bars(spark, base_dir))


# --- landing accounting --------------------------------------------------------


def relanded_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing files that arrived more than once."""
    return L.relanded_files(_table(spark, base_dir, "landing_files"))


def landing_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily arrivals per landing folder: data, junk, late and repeated files."""
    return L.landing_inventory(_table(spark, base_dir, "landing_files"))


def landing_lag_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetch-to-arrival delay statistics per landing folder."""
    return L.landing_lag_stats(_table(spark, base_dir, "landing_files"))


def count_batch_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records held by each saved social batch file."""
    return L.count_batch_records(
        _table(spark, base_dir, "landing_files"),
        _table(spark, base_dir, "raw_tweets"),
        _table(spark, base_dir, "raw_posts"),
    )


def late_tweets_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tweets first collected more than a week after they were written."""
    return L.late_tweets_report(_table(spark, base_dir, "raw_tweets"))


def _tweets(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Current tweets with their id and the named columns only."""
    return V.tweets_latest_version(_table(spark, base_dir, "raw_tweets"), ["id", *columns])


def _posts(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Current posts with their id and the named columns only."""
    return V.posts_latest_version(_table(spark, base_dir, "raw_posts"), ["id", *columns])


# --- social analytics -----------------------------------------------------------


def daily_social_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items and interactions per platform and day."""
    return SO.daily_social_activity(_tweets(spark, base_dir, "created_ts", "retweets", "likes"), _posts(spark, base_dir, "created_ts", "score", "comments"))


def top_hashtags_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most used hashtags per day."""
    return SO.top_hashtags_daily(_tweets(spark, base_dir, "text", "created_ts"))


def hashtag_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every hashtag occurrence of every distinct tweet text."""
    return SO.hashtag_index(_table(spark, base_dir, "raw_tweets"))


def cashtag_mentions_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily cashtag mentions with distinct authors."""
    return SO.cashtag_mentions_daily(_tweets(spark, base_dir, "text", "created_ts", "author_id"))


def top_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 most prolific tweet authors."""
    return SO.top_authors(_tweets(spark, base_dir, "author_id", "retweets", "likes"))


def subreddit_engagement_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts, score and comments per forum and day."""
    return SO.subreddit_engagement_daily(_posts(spark, base_dir, "created_ts", "subreddit", "score", "comments"))


def new_authors_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active and first-time tweet authors per day."""
    return SO.new_authors_daily(_tweets(spark, base_dir, "created_ts", "author_id"))


def hashtag_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tweets per pair of hashtags used together."""
    return SO.hashtag_cooccurrence(_tweets(spark, base_dir, "text"))


# --- sentiment ------------------------------------------------------------------


def tweet_lexicon_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon sentiment per current tweet."""
    scores = SE.tweet_lexicon_sentiment(_tweets(spark, base_dir, "text", "lang", "created_ts"), _table(spark, base_dir, "sentiment_lexicon"))
    return scores.select("id", "lang", "matched", "sentiment")


def post_lexicon_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon sentiment per current post."""
    scores = SE.post_lexicon_sentiment(_posts(spark, base_dir, "title", "selftext", "created_ts"), _table(spark, base_dir, "sentiment_lexicon"))
    return scores.select("id", "matched", "sentiment")


def _scores(spark: SparkSession, base_dir: str, *columns: str) -> tuple[DataFrame, DataFrame]:
    """Current tweets with their text, language, time and the named columns, and their sentiment."""
    tweets = _tweets(spark, base_dir, "text", "lang", "created_ts", *columns)
    lexicon = _table(spark, base_dir, "sentiment_lexicon")
    return tweets, SE.tweet_lexicon_sentiment(tweets, lexicon)


def daily_sentiment_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean tweet and post sentiment per day."""
    _, tweet_scores = _scores(spark, base_dir)
    post_scores = SE.post_lexicon_sentiment(_posts(spark, base_dir, "title", "selftext", "created_ts"), _table(spark, base_dir, "sentiment_lexicon"))
    return SE.daily_sentiment_index(tweet_scores, post_scores)


def hashtag_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean sentiment of the tweets carrying each hashtag."""
    tagged = SO.tweet_tags(_tweets(spark, base_dir, "text", "lang", "created_ts"))
    return SE.hashtag_sentiment(SE.tweet_lexicon_sentiment(tagged, _table(spark, base_dir, "sentiment_lexicon"), ["tags"]))


def lexicon_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of tweets per language with at least one lexicon word."""
    tweets = _tweets(spark, base_dir, "text", "lang", "created_ts")
    return SE.lexicon_coverage(SE.tweet_lexicon_sentiment(tweets, _table(spark, base_dir, "sentiment_lexicon")))


def sentiment_ewma(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exponentially weighted daily tweet sentiment."""
    _, tweet_scores = _scores(spark, base_dir)
    return SE.sentiment_ewma(SE.daily_tweet_sentiment(tweet_scores))


def label_consensus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Majority-vote label per hand-labelled tweet."""
    return SE.label_consensus(_table(spark, base_dir, "tweet_labels"))


# --- calendar and correlations --------------------------------------------------


def _spy_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return TS.trading_calendar(_bars(spark, base_dir))


def align_posts_to_trading_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current post with its exchange-local date and next trading day."""
    posts = _posts(spark, base_dir, "created_ts").select("id", "created_ts")
    return CAL.align_to_trading_day(posts, _spy_calendar(spark, base_dir)).select(
        "id", "created_ts", "local_date", "trading_date"
    )


def _materialized_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current bars written once to the checkpoint folder, for queries that read them several times.

    Decoding the quote responses is the costly part of every market query;
    the current-bar table is small (one row per symbol and day), so it is
    computed once, written under the shared checkpoint folder, and re-read
    rather than recomputed per use.
    """
    return materialize(_bars(spark, base_dir), "current_bars")


def market_sentiment_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of each symbol's return with tweet sentiment 0 to 3 trading days earlier."""
    _, scores = _scores(spark, base_dir)
    bars = _materialized_bars(spark, base_dir)
    return CO.market_sentiment_correlation(TS.daily_returns(bars), scores, TS.trading_calendar(bars))


def return_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise correlation of daily returns between symbols with 30 common days."""
    return CO.return_correlation_matrix(TS.daily_returns(_materialized_bars(spark, base_dir)))


# --- approximate aggregates and samples --------------------------------------------


def approx_distinct_authors_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct tweet authors per day."""
    return AP.approx_distinct_authors_daily(_table(spark, base_dir, "raw_tweets"))


def approx_retweet_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate retweet quantiles per language."""
    return AP.approx_retweet_quantiles(_tweets(spark, base_dir, "lang", "retweets"))


def approx_top_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 20 most frequent hashtags."""
    return AP.approx_top_hashtags(_tweets(spark, base_dir, "text"))


def sample_tweets_by_lang(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 1% sample of current tweets per language."""
    return AP.sample_by_lang(_tweets(spark, base_dir, "lang"))


# --- collector replays and archives -----------------------------------------------------


_SEARCH_SCHEMA = (
    "fetch_date date, rank int, id string, text string, created_at string, author_id string, "
    "retweets bigint, likes bigint, lang string"
)
_HOT_SCHEMA = (
    "fetch_date date, rank int, id string, title string, author string, score bigint, comments bigint, "
    "created_utc double, url string, selftext string"
)


def _save_snapshots(spark: SparkSession, result: DataFrame, prefix: str, hour: int, name: str, schema: str) -> DataFrame:
    """Save every fetch of the year, also one without results, and read the snapshots back."""
    as_of = F.to_timestamp("fetch_date") + F.expr(f"INTERVAL {hour} HOURS")
    days = spark.range(1).select(F.explode(F.sequence(F.lit(RP.FIRST_FETCH), F.lit(RP.LAST_FETCH))).alias("fetch_date"))
    root = scratch_dir(spark, name)
    stamped = result.withColumn("snapshot", snapshot_name(prefix, as_of))
    write_json_snapshot(stamped, root, fetches=days.select(snapshot_name(prefix, as_of).alias("snapshot")))
    return read_json_snapshots(spark, root, schema)


def tweet_search_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the daily '#SP500 lang:es -is:retweet' search, saving one JSON snapshot per fetch."""
    result = RP.tweet_search_fetch(_tweets(spark, base_dir, "text", "author_id", "created_ts", "retweets", "likes", "lang", "is_retweet"))
    return _save_snapshots(spark, result, "twitter_sp500", 8, "tweet_search_fetch", _SEARCH_SCHEMA)


def hot_posts_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the daily hot listing of the investing forum, saving one JSON snapshot per fetch."""
    records = V.post_versions(_table(spark, base_dir, "raw_posts"))
    result = RP.hot_posts_fetch(records)
    return _save_snapshots(spark, result, "investing_posts", 8, "hot_posts_fetch", _HOT_SCHEMA)


def archive_raw_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive raw tweets and posts by fetch month; report rows per source and month."""
    root = warehouse_dir(spark, "archive", base_dir)
    return AR.archive_raw_by_month(
        spark,
        {"tweets": _table(spark, base_dir, "raw_tweets"), "posts": _table(spark, base_dir, "raw_posts")},
        root,
    )


# --- graphs ----------------------------------------------------------------------


def hashtag_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtag communities: components of the pairs used together in five or more tweets."""
    tweets = _tweets(spark, base_dir, "text")
    return G.hashtag_communities(SO.tweet_tags(tweets), SO.hashtag_cooccurrence(tweets))


def retweet_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of accounts in the who-retweets-whom graph."""
    return G.pagerank(G.retweet_edges(_tweets(spark, base_dir, "text", "author_id")))


def retweet_graph_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Separate groups of accounts: those linked by retweets, directly or through others."""
    return G.retweet_components(G.retweet_edges(_tweets(spark, base_dir, "text", "author_id")))


# --- learned models ------------------------------------------------------------------


def sentiment_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train a tweet sentiment classifier on hand labels and label every tweet.

    The model and its metadata (training time, hold-out accuracy) are saved
    under the warehouse folder ``models/sentiment_classifier``.
    """
    tweets, scores = _scores(spark, base_dir)
    features = materialize(ML.tweet_sentiment_features(tweets, scores), "sentiment_features")
    consensus = SE.label_consensus(_table(spark, base_dir, "tweet_labels"))
    trained = ML.train_sentiment_classifier(features, consensus)
    trained = ML.save_model(
        trained, warehouse_dir(spark, "models/sentiment_classifier", base_dir), dt.datetime.now(dt.timezone.utc)
    )
    return ML.predict_sentiment(trained, features)


def return_direction_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict each symbol's next-day return direction from daily social activity and sentiment."""
    tweets, tweet_scores = _scores(spark, base_dir)
    posts = _posts(spark, base_dir, "title", "selftext", "created_ts", "score", "comments")
    post_scores = SE.post_lexicon_sentiment(posts, _table(spark, base_dir, "sentiment_lexicon"))
    bars = _materialized_bars(spark, base_dir)
    features = ML.direction_features(
        TS.daily_returns(bars),
        TS.trading_calendar(bars),
        tweet_scores.filter(F.col("sentiment").isNotNull()),
        post_scores.filter(F.col("sentiment").isNotNull()),
        tweets.filter(F.col("created_ts").isNotNull()),
    )
    trained, scored = ML.train_direction_model(materialize(features, "direction_features"))
    ML.save_model(trained, warehouse_dir(spark, "models/return_direction", base_dir), dt.datetime.now(dt.timezone.utc))
    return scored


# --- further analytics ---------------------------------------------------------------


def compact_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last 100 current bars of every symbol."""
    return QT.compact_series(_bars(spark, base_dir)).select(*QT.BAR_COLUMNS)


def weekly_distinct_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tweet authors per week, merged from daily sketches."""
    return AP.weekly_distinct_authors(AP.daily_author_sketches(_table(spark, base_dir, "raw_tweets")))


def symbol_sentiment_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tweets, authors and mean sentiment per cashtag symbol and trading day."""
    tweets, scores = _scores(spark, base_dir, "author_id")
    return SO.symbol_sentiment_daily(tweets.filter(F.col("created_ts").isNotNull()), scores, _spy_calendar(spark, base_dir))


def post_cashtag_mentions_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forum posts mentioning each cashtag per day, with distinct authors."""
    return SO.post_cashtag_mentions_daily(_posts(spark, base_dir, "title", "selftext", "created_ts", "author"))


def symbol_sentiment_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of each symbol's return with the sentiment of tweets naming its cashtag, 0 to 3 days earlier."""
    tweets, scores = _scores(spark, base_dir, "author_id")
    bars = _materialized_bars(spark, base_dir)
    calendar = TS.trading_calendar(bars)
    per_symbol = SO.symbol_sentiment_daily(tweets.filter(F.col("created_ts").isNotNull()), scores, calendar)
    return CO.symbol_sentiment_correlation(TS.daily_returns(bars), per_symbol, calendar)


def bar_revision_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often and how much later fetches revise each symbol's daily bars."""
    return V.bar_revision_impact(bar_revision_history(spark, base_dir))


# --- prices beside social activity ------------------------------------------------------


def _stored(spark: SparkSession, base_dir: str, name: str, rows: DataFrame) -> DataFrame:
    """Replace the warehouse table ``name`` with ``rows`` and read it back."""
    location = warehouse_dir(spark, name, base_dir)
    overwrite_collection(rows, location)
    return spark.read.parquet(location)


def symbol_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total return, volatility, worst drawdown, beta and tracking error per symbol."""
    return TS.symbol_performance(_materialized_bars(spark, base_dir))


def weekly_symbol_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly tweets, posts and distinct authors naming each symbol, merged from a stored table of daily summaries."""
    days = AP.symbol_author_days(
        _tweets(spark, base_dir, "text", "created_ts", "author_id"),
        _posts(spark, base_dir, "title", "selftext", "created_ts", "author"),
    )
    return AP.weekly_symbol_activity(_stored(spark, base_dir, "symbol_author_days", days))


def market_social_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prices and returns beside the tweets and posts naming each symbol, stored as a dashboard table."""
    mart = MA.market_social_mart(
        _materialized_bars(spark, base_dir),
        _tweets(spark, base_dir, "text", "lang", "created_ts"),
        _posts(spark, base_dir, "title", "selftext", "created_ts"),
        _table(spark, base_dir, "sentiment_lexicon"),
    )
    return _stored(spark, base_dir, "market_social_mart", mart)


def morning_forecast_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """What was known each morning before trading, beside the return that followed."""
    bars = materialize(QT.bars_with_fetch(_table(spark, base_dir, "quote_files")), "fetched_bars")
    return MA.morning_forecast_inputs(
        TS.daily_returns(V.bars_latest_version(bars)),
        materialize(V.bar_revision_history(bars), "bar_history"),
        _table(spark, base_dir, "raw_tweets"),
        _table(spark, base_dir, "sentiment_lexicon"),
    )


def quote_snapshot_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack quote responses into monthly JSON Lines archives and summarise what they read back as."""
    location = warehouse_dir(spark, "quote_archive", base_dir)
    AR.archive_quote_snapshots(_table(spark, base_dir, "quote_files"), location)
    return AR.quote_archive_summary(AR.read_quote_archive(spark, location))


# --- does social activity tell anything about prices? -----------------------------------------


def author_track_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the next return of the symbols an account names went the way of its mood."""
    tweets = _tweets(spark, base_dir, "text", "lang", "created_ts", "author_id", "is_retweet")
    carried = ["author_id", "is_retweet", "text"]
    scores = SE.tweet_lexicon_sentiment(tweets.filter(F.contains("text", F.lit("$"))), _table(spark, base_dir, "sentiment_lexicon"), carried)
    bars = _materialized_bars(spark, base_dir)
    return ST.author_track_record(scores, TS.daily_returns(bars), TS.trading_calendar(bars))


def mention_event_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """How prices move against the index fund in the days around a sudden rise in mentions."""
    mentions = ST.daily_mentions(_tweets(spark, base_dir, "text", "created_ts"), _posts(spark, base_dir, "title", "selftext", "created_ts"))
    return ST.mention_event_study(TS.daily_returns(_materialized_bars(spark, base_dir)), mentions)


def mood_strategy_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """What holding a symbol only on days after a morning of good mood would have earned."""
    return ST.mood_strategy_backtest(morning_forecast_inputs(spark, base_dir))


# --- deletions --------------------------------------------------------------------------------


def erase_deleted_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the stored tables without the tweets and posts that deletion notices cover; return what was erased."""
    names = ("raw_tweets", "raw_posts", "tweet_labels", "deletion_notices")
    tables = [_table(spark, base_dir, name) for name in names]
    return spark.read.parquet(jobs.erase_deleted_items(spark, *tables, warehouse_dir(spark, "after_deletions", base_dir)))


# --- searches ---------------------------------------------------------------------------------


# --- older sources -------------------------------------------------------------------------


def document_store_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Import the old document store's export into typed tables and return their tweets and posts."""
    store = warehouse_dir(spark, "document_store", base_dir)
    jobs.import_document_store(spark, _table(spark, base_dir, "store_export"), store)
    return DO.store_history(spark.read.parquet(f"{store}/{DO.TWEETS}"), spark.read.parquet(f"{store}/{DO.POSTS}"))


def store_field_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field that documents of the old store have, with its types and how many documents have it."""
    records, _ = DO.read_export(_table(spark, base_dir, "store_export"))
    return DO.field_catalogue(records)
