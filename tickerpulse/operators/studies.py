"""Studies of whether social activity tells anything about prices.

All take returns with one row per symbol and trading day
(:func:`~tickerpulse.operators.timeseries.daily_returns`), so a window over a
symbol is as long as its history, however often it is mentioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions import cashtags
from tickerpulse.operators.calendar import align_to_trading_day, local_date
from tickerpulse.operators.sentiment import post_text

#: Sums of lexicon weights that cancel out leave a rest of this size at most.
NEUTRAL = 1e-9


def _history(*span: int):
    order = Window.partitionBy("symbol").orderBy("date")
    return order.rowsBetween(*span) if span else order


def _next_returns(returns: DataFrame, calendar: DataFrame) -> DataFrame:
    """(symbol, trading_date, outcome): for each day, the return of the symbol's first row after it.

    Every row covers the days from the one before it up to the day before
    its own; a symbol's first row covers those since the calendar began.
    """
    began = calendar.agg(F.min("date")).scalar()
    since = F.coalesce(F.lag("date").over(_history()), F.least(began, F.date_sub("date", 1)))
    spans = returns.select("symbol", F.col("daily_return").alias("outcome"), since.alias("since"), F.date_sub("date", 1).alias("until"))
    return spans.select("symbol", "outcome", F.explode(F.sequence("since", "until")).alias("trading_date"))


def author_track_record(scored_tweets: DataFrame, returns: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per author: calls made, calls that came true, their share and the mean gain of following them.

    ``scored_tweets`` has author_id, created_ts, is_retweet, text and
    sentiment.  An original tweet with a mood makes one call per symbol it
    names: that the symbol's next return has the sign of the mood.  Where
    that return is missing or zero there is no call.
    """
    own = scored_tweets.filter(
        F.col("author_id").isNotNull()
        & ~F.coalesce("is_retweet", F.lit(False))
        & (F.abs("sentiment") > NEUTRAL)
    ).withColumn("symbols", cashtags("text")).filter(F.size("symbols") > 0)
    dated = align_to_trading_day(own.select("author_id", "created_ts", "symbols", F.signum("sentiment").alias("side")), calendar)
    claims = dated.select("author_id", "side", "trading_date", F.explode("symbols").alias("symbol"))
    calls = claims.join(_next_returns(returns, calendar).filter(F.col("outcome") != 0), ["symbol", "trading_date"])
    gain = F.col("side") * F.col("outcome")
    return calls.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(gain > 0).alias("hits"),
        F.avg((gain > 0).cast("double")).alias("hit_rate"),
        F.avg(gain).alias("mean_gain"),
    )


def daily_mentions(current_tweets: DataFrame, current_posts: DataFrame) -> DataFrame:
    """(symbol, date, mentions): tweets and posts naming each symbol per exchange-local date, once per item."""
    tweets = current_tweets.select("created_ts", cashtags("text").alias("symbols"))
    posts = current_posts.select("created_ts", cashtags(post_text()).alias("symbols"))
    named = tweets.unionByName(posts).filter(F.col("created_ts").isNotNull()).select(
        F.explode("symbols").alias("symbol"), local_date().alias("date")
    )
    return named.groupBy("symbol", "date").agg(F.count(F.lit(1)).alias("mentions"))


def mention_event_study(
    returns: DataFrame, mentions: DataFrame, index: str = "SPY", days: int = 20, factor: float = 2.0, reach: int = 5
) -> DataFrame:
    """Mean return above the index fund in the days around a sudden rise in mentions.

    An event is a row with more than ``factor`` times the mean mentions of
    the symbol's ``days`` rows before it.  Returns are taken up to ``reach``
    rows before and after; ``cumulative_return`` adds up their means.
    """
    of_index = returns.filter(F.col("symbol") == index).select("date", F.col("daily_return").alias("index_return"))
    rows = returns.filter(F.col("symbol") != index).select("symbol", "date", "daily_return")
    rows = rows.join(of_index, "date", "left").join(mentions, ["symbol", "date"], "left").select(
        "symbol",
        "date",
        (F.col("daily_return") - F.col("index_return")).alias("abnormal"),
        F.coalesce("mentions", F.lit(0)).alias("mentions"),
    )
    before = _history(-days, -1)
    usual = F.when(F.count(F.lit(1)).over(before) == days, F.avg("mentions").over(before))
    around = F.array(*[F.lead("abnormal", k).over(_history()) for k in range(-reach, reach + 1)])
    events = rows.select("mentions", usual.alias("usual"), around.alias("around")).filter(
        F.col("mentions") > factor * F.col("usual")
    )
    found = events.select(F.posexplode("around").alias("place", "abnormal")).groupBy("place").agg(
        F.count("abnormal").alias("events"),
        F.avg("abnormal").alias("mean_return"),
        (F.stddev_samp("abnormal") / F.sqrt(F.count("abnormal"))).alias("std_error"),
    )
    offsets = returns.sparkSession.range(2 * reach + 1).select(F.col("id").cast("int").alias("place"))
    # One row per offset: the running sum needs no partitions.
    so_far = Window.orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    return offsets.join(found, "place", "left").select(
        (F.col("place") - reach).alias("offset"), F.coalesce("events", F.lit(0)).alias("events"), "mean_return", "std_error"
    ).withColumn("cumulative_return", F.sum("mean_return").over(so_far))


def mood_strategy_backtest(mornings: DataFrame) -> DataFrame:
    """Per symbol: the return of holding it only after a morning of good mood, against holding it throughout.

    ``mornings`` are rows of
    :func:`~tickerpulse.operators.marts.morning_forecast_inputs`, so a day is
    judged by what was known before it.  Days without a return are left out.
    """
    held = F.coalesce(F.col("tweet_sentiment") > NEUTRAL, F.lit(False))
    days = mornings.filter(F.col("next_return").isNotNull()).select("symbol", "date", "next_return", held.alias("held"))
    growth = F.when(F.col("held"), 1 + F.col("next_return")).otherwise(1.0)
    so_far = _history(Window.unboundedPreceding, 0)
    valued = days.withColumn("growth", growth).withColumn("value", F.product("growth").over(so_far))
    peak = F.greatest(F.lit(1.0), F.max("value").over(so_far))
    return valued.withColumn("drawdown", F.col("value") / peak - 1).groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.count_if("held").alias("days_held"),
        (F.product("growth") - 1).alias("strategy_return"),
        (F.product(1 + F.col("next_return")) - 1).alias("hold_return"),
        F.min("drawdown").alias("max_drawdown"),
    )
