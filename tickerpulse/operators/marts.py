"""Tables that bring prices and social activity together, per symbol and trading day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions import cashtags
from tickerpulse.operators.calendar import align_to_trading_day
from tickerpulse.operators.sentiment import post_lexicon_sentiment, post_text, tweet_lexicon_sentiment
from tickerpulse.operators.timeseries import daily_returns, trading_calendar
from tickerpulse.operators.versions import tweet_versions


def market_social_mart(current_bars: DataFrame, current_tweets: DataFrame, current_posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Each bar with its return and the tweets and posts that named its symbol that trading day.

    Items count on the first trading day on or after their exchange-local
    date, once per symbol they name.  Only items that name a symbol are
    scored.
    """
    calendar = trading_calendar(current_bars)

    def per_day(scored: DataFrame, items: str, mood: str) -> DataFrame:
        aligned = align_to_trading_day(scored, calendar)
        named = aligned.select(F.explode("symbols").alias("symbol"), F.col("trading_date").alias("date"), "sentiment")
        return named.groupBy("symbol", "date").agg(F.count(F.lit(1)).alias(items), F.avg("sentiment").alias(mood))

    tweets = current_tweets.withColumn("symbols", cashtags("text")).filter(F.size("symbols") > 0)
    posts = current_posts.withColumn("symbols", cashtags(post_text())).filter(F.size("symbols") > 0)
    by_tweets = per_day(tweet_lexicon_sentiment(tweets, lexicon, ["symbols"]), "tweets", "tweet_sentiment")
    by_posts = per_day(post_lexicon_sentiment(posts, lexicon, ["symbols"]), "posts", "post_sentiment")
    day = ["symbol", "date"]
    prices = current_bars.select(*day, "close", "volume").join(daily_returns(current_bars).select(*day, "daily_return"), day)
    return prices.join(by_tweets, day, "left").join(by_posts, day, "left").select(
        *prices.columns,
        F.coalesce("tweets", F.lit(0)).alias("tweets"),
        F.coalesce("posts", F.lit(0)).alias("posts"),
        "tweet_sentiment",
        "post_sentiment",
    )


def _first_run(ts: Column, hour: int) -> Column:
    """The date of the first daily run, at ``hour`` UTC, at or after an instant."""
    return F.to_date(ts + F.expr(f"INTERVAL {24 - hour} HOURS - INTERVAL 1 MICROSECOND"))


def _known_dates(returns: DataFrame, history: DataFrame, hour: int) -> DataFrame:
    """Return rows with the two newest bar dates before theirs that the morning's run knew.

    A bar date joins the known ones on the later of the day after it and the
    first run after its first fetch.  A running maximum in that order gives
    the newest known date.  Each arrival leaves the lesser of itself and the
    newest so far behind; the greatest of those is the second newest.  The
    window of a symbol has two rows per trading day.
    """
    fetched = history.groupBy("symbol", "date").agg(F.min("valid_from").alias("first_fetch"))
    arrivals = fetched.select(
        "symbol",
        F.greatest(F.date_add("date", 1), _first_run(F.col("first_fetch"), hour)).alias("day"),
        F.col("date").alias("known"),
        F.lit(None).cast("double").alias("next_return"),
        F.lit(False).alias("wanted"),
    )
    wanted = returns.select(
        "symbol",
        F.col("date").alias("day"),
        F.lit(None).cast("date").alias("known"),
        F.col("daily_return").alias("next_return"),
        F.lit(True).alias("wanted"),
    )
    order = Window.partitionBy("symbol").orderBy("day", "wanted", "known")
    until, before = (order.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    newest = arrivals.unionByName(wanted).select(
        "*", F.max("known").over(until).alias("last_date"), F.max("known").over(before).alias("newest_before")
    )
    behind = F.when(F.col("known").isNotNull() & F.col("newest_before").isNotNull(), F.least("known", "newest_before"))
    both = newest.withColumn("behind", behind).withColumn("prior_date", F.max("behind").over(until))
    return both.filter(F.col("wanted") & F.col("last_date").isNotNull()).select(
        "symbol", F.col("day").alias("date"), "last_date", "prior_date", "next_return"
    )


def _known_tweet_mood(raw_tweets: DataFrame, lexicon: DataFrame, hour: int, days: int) -> DataFrame:
    """Per daily run: tweets of the last ``days`` days as known then, and their mean sentiment.

    A tweet's record counts from its fetch until the next one.  Within the
    search span that is at most one row per tweet and run.
    """
    versions = tweet_versions(raw_tweets).filter(F.col("fetched_at").isNotNull())
    records = versions.groupBy("id", "fetched_at").agg(
        F.min_by(F.struct("text", "lang", "created_ts"), "file_name").alias("r")
    )
    replaced = F.lead("fetched_at").over(Window.partitionBy("id").orderBy("fetched_at"))
    created = F.to_date(F.col("created_ts") - F.expr(f"INTERVAL {hour} HOURS"))
    spans = records.select("id", "r.*", "fetched_at", replaced.alias("replaced_at")).select(
        "id",
        "text",
        "lang",
        "created_ts",
        F.greatest(_first_run(F.col("fetched_at"), hour), F.date_add(created, 1)).alias("first_day"),
        F.least(F.date_add(created, days), F.date_sub(_first_run(F.col("replaced_at"), hour), 1)).alias("last_day"),
    )
    seen = spans.filter(F.col("created_ts").isNotNull() & (F.col("first_day") <= F.col("last_day")))
    scored = tweet_lexicon_sentiment(seen, lexicon, ["first_day", "last_day"])
    daily = scored.select(F.explode(F.sequence("first_day", "last_day")).alias("date"), "sentiment")
    return daily.groupBy("date").agg(F.count(F.lit(1)).alias("tweets"), F.avg("sentiment").alias("tweet_sentiment"))


def morning_forecast_inputs(
    returns: DataFrame, history: DataFrame, raw_tweets: DataFrame, lexicon: DataFrame, hour: int = 9, days: int = 7
) -> DataFrame:
    """What the run at ``hour`` UTC knew before each trading day, beside the return that followed.

    ``history`` holds every version of every bar with its validity
    (:func:`~tickerpulse.operators.versions.bar_revision_history`), so a
    later revision never leaks into an earlier morning.
    """
    known = _known_dates(returns, history, hour)
    run_at = F.to_timestamp("date") + F.expr(f"INTERVAL {hour} HOURS")

    def with_close(rows: DataFrame, date: str, close: str) -> DataFrame:
        bars = history.select("symbol", F.col("date").alias(date), F.col("close").alias(close), "valid_from", "valid_to")
        valid = (F.col("valid_from") <= run_at) & (F.col("valid_to").isNull() | (F.col("valid_to") > run_at))
        same = (rows["symbol"] == bars["symbol"]) & (rows[date] == bars[date])
        return rows.join(bars, same & valid, "left").select(*[rows[c] for c in rows.columns], close)

    priced = with_close(with_close(known, "last_date", "last_close"), "prior_date", "prior_close")
    return priced.join(_known_tweet_mood(raw_tweets, lexicon, hour, days), "date", "left").select(
        "symbol",
        "date",
        "last_date",
        "last_close",
        (F.try_divide("last_close", "prior_close") - 1).alias("last_return"),
        F.coalesce("tweets", F.lit(0)).alias("tweets"),
        "tweet_sentiment",
        "next_return",
    )
