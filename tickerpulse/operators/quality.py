"""Record checks: quarantine reasons for raw records and bar consistency flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerpulse.functions import parse_timestamp, subreddit_from_file_name


def _blank(c: str):
    return F.col(c).isNull() | F.col(c).rlike(r"(?U)^\s*$")


def quarantine_bad_tweets(raw_tweets: DataFrame) -> DataFrame:
    """Raw tweet rows that cannot be processed, with the first failing reason.

    Order of checks: ``no_text`` (null or blank text), ``bad_time`` (creation
    time unreadable), ``no_metrics`` (counters struct or a counter null),
    ``no_lang`` (null or blank language).
    """
    m = F.col("public_metrics")
    reason = (
        F.when(_blank("text"), F.lit("no_text"))
        .when(parse_timestamp("created_at").isNull(), F.lit("bad_time"))
        .when(m.isNull() | m["retweet_count"].isNull() | m["like_count"].isNull(), F.lit("no_metrics"))
        .when(_blank("lang"), F.lit("no_lang"))
    )
    return raw_tweets.select("id", "file_name", reason.alias("reason")).filter(F.col("reason").isNotNull())


def quarantine_bad_posts(raw_posts: DataFrame) -> DataFrame:
    """Raw post rows that cannot be processed, with the first failing reason.

    Order of checks: ``bad_time`` (no epoch), ``no_counters`` (score and
    comments both null), ``no_subreddit`` (none in the record or file name),
    ``no_author`` (null, the text 'None' or '[deleted]').
    """
    sub = F.coalesce(F.col("subreddit"), subreddit_from_file_name("file_name"))
    reason = (
        F.when(F.col("created_utc").isNull(), F.lit("bad_time"))
        .when(F.col("score").isNull() & F.col("comments").isNull(), F.lit("no_counters"))
        .when(sub.isNull(), F.lit("no_subreddit"))
        .when(F.col("author").isNull() | F.col("author").isin("None", "[deleted]"), F.lit("no_author"))
    )
    return raw_posts.select("id", "file_name", reason.alias("reason")).filter(F.col("reason").isNotNull())


def bar_quality_report(current_bars: DataFrame) -> DataFrame:
    """Current bars with missing or inconsistent values and the issue codes that apply."""
    o, h, l, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    checks = [
        ("null_value", o.isNull() | h.isNull() | l.isNull() | c.isNull() | v.isNull()),
        ("high_below_low", h < l),
        ("open_outside", (o < l) | (o > h)),
        ("close_outside", (c < l) | (c > h)),
        ("non_positive", (o <= 0) | (h <= 0) | (l <= 0) | (c <= 0) | (v < 0)),
    ]
    # A comparison with null is unknown, not an issue: coalesce to false.
    codes = F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in checks])
    )
    return current_bars.select("symbol", "date", codes.alias("issues")).filter(F.size("issues") > 0)


def conform_schema(df: DataFrame, schema: StructType, record: str | None = None) -> DataFrame:
    """Give records the declared fields and types.

    Each declared field is read with ``try_cast`` (unreadable values become
    null instead of failing the job).  A field that is no column is read from
    the VARIANT column ``record`` if one is named, and is a typed null
    otherwise.  Columns outside the schema are kept after the declared ones.
    """
    present = set(df.columns)

    def read(field) -> Column:
        if field.name in present:
            return F.col(field.name).try_cast(field.dataType)
        if record is not None:
            return F.try_variant_get(record, f"$['{field.name}']", field.dataType.simpleString())
        return F.lit(None).cast(field.dataType)

    extra = [c for c in df.columns if c not in set(schema.fieldNames())]
    return df.select(*[read(f).alias(f.name) for f in schema.fields], *extra)
