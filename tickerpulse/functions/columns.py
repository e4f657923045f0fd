"""Parsing and formatting Columns for quotes, tweets and posts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# A hashtag is '#' followed by a maximal run of ASCII word characters; the
# unicode variant also accepts letters and digits of any script.
HASHTAG_PATTERN = "#([A-Za-z0-9_]+)"
UNICODE_HASHTAG_PATTERN = "#([\\p{L}\\p{N}_]+)"

# A cashtag is '$' and one to five ASCII letters not followed by a letter or digit.
CASHTAG_PATTERN = "\\$([A-Za-z]{1,5})(?![\\p{L}\\p{N}])"

# The fetch stamp every landing file name ends with: yyyyMMdd_HHmmss before the extension.
FETCH_STAMP_PATTERN = "([0-9]{8}_[0-9]{6})[^0-9]*$"

# Timestamp texts accepted for tweets: ISO with a Z (optional fraction), or
# a space-separated time followed by a numeric offset such as +00:00.
ISO_Z_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?Z$"
SPACE_OFFSET_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}$"

_DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DECIMAL_PATTERN = "^\\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\s*$"
_WHOLE_NUMBER_PATTERN = "^\\s*[+-]?[0-9]+\\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _or_fail(text: Column, value: Column, kind: str) -> Column:
    """``value``, but an error where there is text that gave none."""
    unreadable = F.raise_error(F.concat(F.lit(f"unreadable {kind}: "), text))
    return F.when(text.isNotNull() & value.isNull(), unreadable).otherwise(value)


def parse_price(c: Column | str, strict: bool = False) -> Column:
    """Price text to double; unreadable text gives null, or fails when strict."""
    c = _col(c)
    number = F.when(c.rlike(_DECIMAL_PATTERN), c.try_cast("double"))
    return _or_fail(c, number, "price") if strict else number


def parse_volume(c: Column | str, strict: bool = False) -> Column:
    """Volume text to long; only whole numbers read ('123.0' is unreadable)."""
    c = _col(c)
    if strict:
        return c.cast("long")
    return F.when(c.rlike(_WHOLE_NUMBER_PATTERN), c.try_cast("long"))


def parse_trade_date(c: Column | str, strict: bool = False) -> Column:
    """A yyyy-MM-dd series key to a date; null when not a real calendar date, or fails when strict."""
    c = _col(c)
    date = F.when(c.rlike(_DATE_PATTERN), c.try_cast("date"))
    return _or_fail(c, date, "date") if strict else date


def parse_timestamp(c: Column | str) -> Column:
    """Tweet creation text to an instant, null for any other shape."""
    c = _col(c)
    accepted = c.rlike(ISO_Z_PATTERN) | c.rlike(SPACE_OFFSET_PATTERN)
    return F.when(accepted, F.try_to_timestamp(c))


def epoch_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds (possibly fractional) to an instant, dropping the fraction."""
    return F.timestamp_seconds(_col(c).try_cast("long"))


def fetch_stamp(file_name: Column | str) -> Column:
    """The UTC fetch time written into a landing file name, or null."""
    stamp = F.regexp_extract(_col(file_name), FETCH_STAMP_PATTERN, 1)
    return F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit("yyyyMMdd_HHmmssX"))


def extract_hashtags(c: Column | str, unicode: bool = False) -> Column:
    """Every hashtag of a text in order, case and repeats kept; null for null."""
    pattern = UNICODE_HASHTAG_PATTERN if unicode else HASHTAG_PATTERN
    return F.regexp_extract_all(_col(c), F.lit(pattern), 1)


def lower_tags(tags: Column | str) -> Column:
    """Hashtags lower-cased and counted once per tweet."""
    return F.array_distinct(F.transform(_col(tags), lambda t: F.lower(t)))


def cashtags(c: Column | str) -> Column:
    """Distinct upper-cased ticker symbols written as cashtags in a text."""
    found = F.regexp_extract_all(_col(c), F.lit(CASHTAG_PATTERN), 1)
    return F.array_distinct(F.transform(found, lambda t: F.upper(t)))


def normalize_lang(c: Column | str) -> Column:
    """Language tag trimmed and lower-cased; 'unknown' when null or empty."""
    return F.coalesce(F.nullif(F.lower(F.trim(_col(c))), F.lit("")), F.lit("unknown"))


def instant(at: dt.datetime) -> Column:
    """A fixed instant; a time without a zone is UTC, whatever the machine's own zone."""
    return F.lit(at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc))


def format_timestamp(c: Column | str) -> Column:
    """Instant to 'yyyy-MM-dd HH:mm:ss+00:00' text in the session zone."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ssxxx")


def author_name(c: Column | str, missing: str = "None") -> Column:
    """Author as text; an absent author becomes the text a collector writes."""
    return F.coalesce(_col(c).cast("string"), F.lit(missing))


def snapshot_name(prefix: Column | str, fetched_at: Column | str) -> Column:
    """Landing file name '<prefix>_<yyyyMMdd_HHmmss>.json' for a fetch time."""
    p = F.lit(prefix) if isinstance(prefix, str) else prefix
    return F.concat(p, F.lit("_"), F.date_format(_col(fetched_at), "yyyyMMdd_HHmmss"), F.lit(".json"))


def subreddit_from_file_name(file_name: Column | str) -> Column:
    """The subreddit a post listing file is named after ('<sub>_posts_...')."""
    return F.nullif(F.regexp_extract(_col(file_name), "^(.*?)_posts_", 1), F.lit(""))


def decode_json(c: Column | str, schema: DataType) -> Column:
    """Response text to a nested value under a declared schema."""
    return F.from_json(_col(c), schema)


def encode_json(c: Column | str) -> Column:
    """Nested value to JSON text, keeping null fields."""
    return F.to_json(_col(c), {"ignoreNullFields": "false"})
