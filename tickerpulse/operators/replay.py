"""Replays of the daily collectors over the landed history.

The collectors ran one search and one hot listing per day.  Replaying them
over the raw tables gives, for every day, the result the collector would
have stored: each candidate record is expanded to the fetch days it
qualifies for (a bounded set per record), then the per-day top-n is a
window with a row limit, which Spark evaluates as a partial top-n in every
task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions import format_timestamp, instant
from tickerpulse.operators.tweets import cap_search_results, filter_recent, search_tweets


#: The days that the collectors are replayed for.
FIRST_FETCH, LAST_FETCH = dt.date(2024, 1, 1), dt.date(2024, 12, 31)


def _fetch_days(first, last, start: dt.date, end: dt.date):
    """Days from ``first`` to ``last`` clipped to [start, end]; empty when they miss it."""
    lo, hi = F.greatest(first, F.lit(start)), F.least(last, F.lit(end))
    return F.when(lo <= hi, F.sequence(lo, hi))


def tweet_search_fetch(
    current_tweets: DataFrame,
    start: dt.date = FIRST_FETCH,
    end: dt.date = LAST_FETCH,
    fetch_hour: int = 8,
    days: int = 7,
    max_results: int = 50,
    hashtag: str = "SP500",
    lang: str = "es",
) -> DataFrame:
    """Daily '#<tag> lang:<lang> -is:retweet' search over the last ``days`` days.

    A fetch on day D runs at ``as_of = D + fetch_hour``; it returns the
    newest ``max_results`` matches created in [as_of - days, as_of).
    """
    matches = search_tweets(current_tweets, hashtag=hashtag, lang=lang).filter(F.col("created_ts").isNotNull())
    # Fetch days whose as_of falls in (created_ts, created_ts + days].
    shifted = F.col("created_ts") - F.expr(f"INTERVAL {fetch_hour} HOURS")
    first = F.date_add(F.to_date(shifted), 1)
    last = F.to_date(shifted + F.expr(f"INTERVAL {days} DAYS"))
    expanded = matches.withColumn("fetch_date", F.explode(_fetch_days(first, last, start, end)))
    w = Window.partitionBy("fetch_date").orderBy(F.col("created_ts").desc(), F.col("id"))
    ranked = expanded.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= max_results)
    return ranked.select(
        "fetch_date",
        F.col("rank").cast("int").alias("rank"),
        "id",
        "text",
        format_timestamp("created_ts").alias("created_at"),
        "author_id",
        "retweets",
        "likes",
        "lang",
    )


def hot_posts_fetch(
    post_records: DataFrame,
    subreddit: str = "investing",
    start: dt.date = FIRST_FETCH,
    end: dt.date = LAST_FETCH,
    fetch_hour: int = 8,
    limit: int = 50,
    probe_days: int = 3,
) -> DataFrame:
    """Daily hot listing of a forum: top posts by ``score / (2 + age_hours)``.

    ``post_records`` are raw post records with ``created_ts``, ``subreddit``
    (recovered) and ``fetched_at``.  On day D (as_of = D + fetch_hour) a
    post is represented by its record from the newest file fetched at or
    before as_of, so each record version is a candidate from its own fetch
    until the post's next fetch.

    A version's score decays with age, so most versions drop out of the top
    ``limit`` within days while staying candidates until the span ends.  To
    avoid expanding every version over all its remaining days, the job first
    ranks each version over its first ``probe_days`` days only.  The
    ``limit``-th value of that subset is a lower bound on the true cut-off
    of each day; the least bound over the following days then tells how
    many days a version (its score fixed) can stay above it, and versions
    are expanded only that far.  Rows cut this way rank below at least
    ``limit`` others, so the result is exact.
    """
    recs = post_records.filter(F.lower("subreddit") == subreddit.lower()).filter(
        F.col("fetched_at").isNotNull()
    )
    # One record per (id, fetch stamp): the smallest file name among equal stamps.
    # Only what ranks a post goes through the replay; titles and bodies join the winners at the end.
    per_fetch = recs.groupBy("id", "fetched_at").agg(
        F.min_by(F.struct("score", "created_ts", "file_name"), F.col("file_name")).alias("r")
    )
    nxt = F.lead("fetched_at").over(Window.partitionBy("id").orderBy("fetched_at"))
    hour = F.expr(f"INTERVAL {fetch_hour} HOURS")
    one_us = F.expr("INTERVAL 1 MICROSECOND")
    # Days whose as_of lies in [fetched_at, next_fetch), clipped to the span.
    first = F.to_date(F.col("fetched_at") - hour + F.expr("INTERVAL 1 DAY") - one_us)
    last = F.when(F.col("next_fetch").isNull(), F.lit(end)).otherwise(F.to_date(F.col("next_fetch") - hour - one_us))
    versions = (
        per_fetch.withColumn("next_fetch", nxt)
        .filter(F.col("r.score").isNotNull() & F.col("r.created_ts").isNotNull())
        .select(
            "id",
            "r",
            F.greatest(first, F.lit(start)).alias("d1"),
            F.least(last, F.lit(end)).alias("d2"),
        )
        .filter(F.col("d1") <= F.col("d2"))
    )

    def ranked_days(df: DataFrame, last_day) -> DataFrame:
        days = df.withColumn("fetch_date", F.explode(F.sequence("d1", last_day)))
        as_of = F.to_timestamp(F.col("fetch_date")) + hour
        cands = days.withColumn("as_of", as_of).filter(F.col("r.created_ts") <= F.col("as_of"))
        age_hours = (F.unix_micros("as_of") - F.unix_micros(F.col("r.created_ts"))) / F.lit(3_600_000_000.0)
        return cands.withColumn("rank_value", F.col("r.score") / (F.lit(2.0) + age_hours))

    def top(df: DataFrame) -> DataFrame:
        w = Window.partitionBy("fetch_date").orderBy(F.col("rank_value").desc(), F.col("id"))
        return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit)

    # Lower bound of each day's cut-off, from the versions' first days only.
    probe = top(ranked_days(versions, F.least("d2", F.date_add("d1", probe_days - 1))))
    cut = probe.filter(F.col("rank") == limit).select("fetch_date", F.col("rank_value").alias("bound"))
    span = F.sequence(F.lit(start), F.lit(end))
    days = versions.sparkSession.range(1).select(F.explode(span).alias("fetch_date"))
    # One row per day of the span: the least bound over that day and all later ones.
    ahead = Window.orderBy(F.col("fetch_date").desc()).rowsBetween(Window.unboundedPreceding, 0)
    floor = days.join(cut, "fetch_date", "left").select(
        F.col("fetch_date").alias("d1"),
        F.min(F.coalesce("bound", F.lit(float("-inf")))).over(ahead).alias("floor"),
    )
    bounded = versions.join(floor, "d1", "left")
    score = F.col("r.score").cast("double")
    # The moment at which the value falls to the floor, an hour added for rounding; no later than the last day's end.
    fades = F.unix_micros("r.created_ts") / 1e6 + (score / F.col("floor") - F.lit(1.0)) * 3600
    last_moment = (end - dt.date(1970, 1, 1)).days * 86400.0 + 2 * 86400
    reach = F.to_date(F.timestamp_seconds(F.least(fades, F.lit(last_moment))) - hour)
    last_useful = (
        F.when(~(F.col("floor") > 0), F.col("d2"))
        .when(score <= 0, F.date_sub("d1", 1))
        .otherwise(F.least("d2", reach))
    )
    kept = bounded.withColumn("d3", last_useful).filter(F.col("d3") >= F.col("d1"))
    ranked = top(ranked_days(kept, F.col("d3"))).select(
        "fetch_date", F.col("rank").cast("int").alias("rank"), "id", F.col("r.file_name").alias("file_name")
    )
    texts = recs.select(
        "id", "file_name", "title", F.coalesce("author", F.lit("None")).alias("author"),
        "score", "comments", "created_utc", "url", "selftext",
    )
    # A file that arrived twice repeats its records.
    return ranked.join(texts, ["id", "file_name"]).dropDuplicates(["fetch_date", "rank"]).select(
        "fetch_date", "rank", "id", "title", "author", "score", "comments", "created_utc", "url", "selftext"
    )


def hot_posts(
    post_records: DataFrame,
    as_of: dt.datetime,
    subreddits: tuple[str, ...] = ("investing",),
    limit: int = 50,
) -> DataFrame:
    """One hot listing per subreddit as fetched at ``as_of``.

    Each post is represented by its record from the newest file fetched at
    or before ``as_of``; posts created later or without a score are left
    out; the top ``limit`` by ``score / (2 + age_hours)`` are numbered per
    subreddit (ties by id).
    """
    wanted = [s.lower() for s in subreddits]
    at = instant(as_of)
    recs = post_records.withColumn("sub", F.lower("subreddit")).filter(
        F.col("sub").isin(wanted) & F.col("fetched_at").isNotNull() & (F.col("fetched_at") <= at)
    )
    newest = recs.groupBy("sub", "id").agg(
        F.min_by(
            F.struct("title", "author", "score", "comments", "created_utc", "created_ts", "url", "selftext"),
            F.struct(-F.unix_micros("fetched_at"), F.col("file_name")),
        ).alias("r")
    )
    cands = newest.filter(
        F.col("r.score").isNotNull() & F.col("r.created_ts").isNotNull() & (F.col("r.created_ts") <= at)
    )
    age_hours = (F.unix_micros(at) - F.unix_micros(F.col("r.created_ts"))) / F.lit(3_600_000_000.0)
    w = Window.partitionBy("sub").orderBy(F.col("rank_value").desc(), F.col("id"))
    ranked = (
        cands.withColumn("rank_value", F.col("r.score") / (F.lit(2.0) + age_hours))
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= limit)
    )
    return ranked.select(
        F.col("sub").alias("subreddit"),
        F.col("rank").cast("int").alias("rank"),
        "id",
        F.col("r.title").alias("title"),
        F.coalesce(F.col("r.author"), F.lit("None")).alias("author"),
        F.col("r.score").alias("score"),
        F.col("r.comments").alias("comments"),
        F.col("r.created_utc").alias("created_utc"),
        F.col("r.url").alias("url"),
        F.col("r.selftext").alias("selftext"),
    )


def search_at(
    current_tweets: DataFrame,
    as_of: dt.datetime,
    days: int = 7,
    max_results: int = 50,
    hashtag: str = "SP500",
    lang: str = "es",
) -> DataFrame:
    """One search as run at ``as_of``: matches of the last ``days`` days, newest first, capped."""
    matches = search_tweets(current_tweets, hashtag=hashtag, lang=lang)
    return cap_search_results(filter_recent(matches, as_of, days), max_results)
