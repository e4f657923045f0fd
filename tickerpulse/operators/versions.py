"""Current versions, revision history and growth of refetched records.

Overlapping fetches repeat bars, tweets and posts; files that arrived twice
repeat them exactly.  The operators here pick one record per key from the
newest fetch by aggregation: each task pre-aggregates its rows before the
shuffle (``min_by`` over a sortable struct), so a key fetched thousands of
times sends one partial row per task, not thousands.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions import epoch_to_timestamp, fetch_stamp, parse_timestamp, subreddit_from_file_name

_LONG_MAX = 9223372036854775807


def _newest_first_key(fetched_at: str, tie: str) -> Column:
    """A struct whose minimum is the newest fetch, ties by the smallest ``tie``."""
    return F.struct(
        F.coalesce(-F.unix_micros(F.col(fetched_at)), F.lit(_LONG_MAX)).alias("k"),
        F.col(tie).alias("t"),
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    fetched_at: str = "fetched_at",
    tie: str = "file_name",
    count_distinct: str | None = "file_name",
) -> DataFrame:
    """One row per key: ``values`` from the newest fetch, and ``n_fetches`` if ``count_distinct`` is given.

    The newest fetch is the greatest ``fetched_at``; ties go to the smallest
    ``tie``.  ``n_fetches`` counts distinct ``count_distinct`` values; it
    comes from an aggregate of its own, so that the shuffle it needs per
    (key, file) carries no other column.
    """
    pick = F.min_by(F.struct(*[F.col(v) for v in values]), _newest_first_key(fetched_at, tie))
    newest = df.groupBy(*keys).agg(pick.alias("_v")).select(*keys, *[F.col("_v")[v].alias(v) for v in values])
    if count_distinct is None:
        return newest
    fetches = df.groupBy(*keys).agg(F.count_distinct(F.col(count_distinct)).alias("n_fetches"))
    return newest.join(fetches, list(keys))


BAR_VERSION_COLUMNS = ("symbol", "date", "open", "high", "low", "close", "volume", "file_id", "fetched_at", "n_fetches")


def bars_latest_version(bars: DataFrame, columns: Sequence[str] = BAR_VERSION_COLUMNS) -> DataFrame:
    """One current bar per (symbol, date) from the newest fetch.

    Input: bars with ``file_id``, ``file_name`` and ``fetched_at``.  The
    symbol is trimmed and upper-cased; bars with a null symbol or date are
    dropped; ties on the fetch stamp go to the smallest file_id; null leaves
    of the chosen bar stay null.  Bars are narrow, so fetches are counted in
    the same aggregation, and only if ``columns`` has ``n_fetches``.
    """
    clean = bars.withColumn("symbol", F.upper(F.trim("symbol"))).filter(
        F.col("symbol").isNotNull() & F.col("date").isNotNull()
    )
    values = [c for c in columns if c not in ("symbol", "date", "n_fetches")]
    found = [F.min_by(F.struct(*values), _newest_first_key("fetched_at", "file_id")).alias("_v")]
    if "n_fetches" in columns:
        found.append(F.count_distinct("file_name").alias("n_fetches"))
    current = clean.groupBy("symbol", "date").agg(*found)
    return current.select(*[F.col("_v")[c].alias(c) if c in values else c for c in columns])


TWEET_VERSION_COLUMNS = (
    "id",
    "text",
    "author_id",
    "created_ts",
    "retweets",
    "likes",
    "lang",
    "is_retweet",
    "fetched_at",
    "n_fetches",
)


def tweet_versions(raw_tweets: DataFrame) -> DataFrame:
    """Raw tweet rows typed for versioning: counters flattened, times parsed, fetch stamp added."""
    return raw_tweets.select(
        "id",
        "text",
        "author_id",
        parse_timestamp("created_at").alias("created_ts"),
        F.col("public_metrics.retweet_count").alias("retweets"),
        F.col("public_metrics.like_count").alias("likes"),
        "lang",
        "is_retweet",
        "file_name",
        fetch_stamp("file_name").alias("fetched_at"),
    )


def _latest_by_id(versions: DataFrame, columns: Sequence[str]) -> DataFrame:
    values = [c for c in columns if c not in ("id", "n_fetches")]
    count = "file_name" if "n_fetches" in columns else None
    return latest_per_key(versions, ["id"], values, count_distinct=count).select(*columns)


def tweets_latest_version(raw_tweets: DataFrame, columns: Sequence[str] = TWEET_VERSION_COLUMNS) -> DataFrame:
    """One current record per tweet id, from the file with the newest fetch stamp.

    Only the raw columns behind ``columns`` are read and shuffled.
    """
    return _latest_by_id(tweet_versions(raw_tweets), columns)


POST_VERSION_COLUMNS = (
    "id",
    "title",
    "author",
    "score",
    "comments",
    "created_ts",
    "url",
    "selftext",
    "subreddit",
    "fetched_at",
    "n_fetches",
)


def post_versions(raw_posts: DataFrame) -> DataFrame:
    """Raw post rows typed for versioning: subreddit recovered, epoch converted, stamp added."""
    sub = F.coalesce(F.col("subreddit"), subreddit_from_file_name("file_name"))
    return raw_posts.select(
        "id",
        "title",
        "author",
        "score",
        "comments",
        epoch_to_timestamp("created_utc").alias("created_ts"),
        "created_utc",
        "url",
        "selftext",
        sub.alias("subreddit"),
        "file_name",
        fetch_stamp("file_name").alias("fetched_at"),
    )


def posts_latest_version(raw_posts: DataFrame, columns: Sequence[str] = POST_VERSION_COLUMNS) -> DataFrame:
    """One current record per post id, from the listing with the newest fetch stamp.

    Only the raw columns behind ``columns`` are read and shuffled.
    """
    return _latest_by_id(post_versions(raw_posts), columns)


def first_and_last_fetch(
    df: DataFrame,
    key: str,
    measures: Sequence[str],
    fetched_at: str = "fetched_at",
    file_name: str = "file_name",
) -> DataFrame:
    """Per key: fetch count, first and last fetch stamps and the measures at each.

    Fetches are distinct file names ordered by stamp, ties by name.  Both
    ends come from one aggregation (``min_by`` / ``max_by`` on a struct).
    """
    order = F.struct(F.col(fetched_at), F.col(file_name))
    vals = F.struct(*[F.col(m) for m in measures], F.col(fetched_at).alias("_at"))
    agg = df.groupBy(key).agg(
        F.count_distinct(file_name).alias("n_fetches"),
        F.min_by(vals, order).alias("_first"),
        F.max_by(vals, order).alias("_last"),
    )
    return agg.select(
        key,
        "n_fetches",
        F.col("_first._at").alias("first_fetched_at"),
        F.col("_last._at").alias("last_fetched_at"),
        *[F.col(f"_first.{m}").alias(f"first_{m}") for m in measures],
        *[F.col(f"_last.{m}").alias(f"last_{m}") for m in measures],
    )


def tweet_metric_growth(raw_tweets: DataFrame) -> DataFrame:
    """How each tweet's retweets and likes changed between its first and last fetch."""
    typed = tweet_versions(raw_tweets)
    g = first_and_last_fetch(typed, "id", ["retweets", "likes"])
    return g.select(
        "id", "n_fetches", "first_fetched_at", "last_fetched_at",
        "first_retweets", "last_retweets", "first_likes", "last_likes",
    )


def post_engagement_growth(raw_posts: DataFrame) -> DataFrame:
    """How each post's score and comments changed between its first and last listing."""
    typed = raw_posts.select("id", "score", "comments", "file_name", fetch_stamp("file_name").alias("fetched_at"))
    g = first_and_last_fetch(typed, "id", ["score", "comments"])
    return g.select(
        "id", "n_fetches", "first_fetched_at", "last_fetched_at",
        "first_score", "last_score", "first_comments", "last_comments",
    )


def bar_revision_history(bars: DataFrame) -> DataFrame:
    """Every distinct version of each daily bar with its validity interval.

    Per (symbol, date), bars are ordered by fetch stamp (one bar per stamp:
    the smallest file_id).  Consecutive fetches with the same values (nulls
    equal) form one version valid from its first fetch until the next
    differing one; the last version is current.  The window is partitioned
    by (symbol, date), so even a symbol fetched a third of the time spreads
    over as many groups as it has dates.
    """
    clean = bars.withColumn("symbol", F.upper(F.trim("symbol"))).filter(
        F.col("symbol").isNotNull() & F.col("date").isNotNull() & F.col("fetched_at").isNotNull()
    )
    vals = ["open", "high", "low", "close", "volume"]
    per_fetch = clean.groupBy("symbol", "date", "fetched_at").agg(
        F.min_by(F.struct(*vals), F.col("file_id")).alias("v")
    )
    w = Window.partitionBy("symbol", "date").orderBy("fetched_at")
    changes = per_fetch.withColumn("_prev", F.lag("v").over(w)).filter(
        F.col("_prev").isNull() | ~F.col("v").eqNullSafe(F.col("_prev"))
    )
    hist = changes.withColumn("valid_to", F.lead("fetched_at").over(w))
    return hist.select(
        "symbol",
        "date",
        F.col("fetched_at").alias("valid_from"),
        *[F.col(f"v.{c}").alias(c) for c in vals],
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def bar_revision_impact(history: DataFrame) -> DataFrame:
    """Per symbol: how many daily bars later fetches revised, and by how much.

    ``history`` is :func:`bar_revision_history`.  A date is revised when it
    has more than one version; the change compares its first and current
    versions (relative change of close and of volume, null when the first
    value is null or 0).  Shares and means are over the revised dates.
    """
    first = F.struct("close", "volume")
    per_date = history.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(first, "valid_from").alias("f"),
        F.max_by(first, "valid_from").alias("l"),
    )

    def change(c: str):
        base = F.col(f"f.{c}").cast("double")
        return F.when(base != 0, F.abs(F.col(f"l.{c}").cast("double") / base - 1))

    revised = F.col("versions") > 1
    return per_date.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("dates"),
        F.count_if(revised).alias("revised_dates"),
        (F.count_if(revised) / F.count(F.lit(1))).alias("revision_share"),
        F.avg(F.when(revised, change("close"))).alias("mean_close_change"),
        F.avg(F.when(revised, change("volume"))).alias("mean_volume_change"),
    )
