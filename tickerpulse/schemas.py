"""Declared schemas for raw records and processed tables.

Raw inputs are read with these schemas instead of inference: inference costs
an extra pass over the data and types the same field differently from file
to file.
"""

from pyspark.sql import types as T

# Top-level keys of a daily-series quote response, as the quote API names them.
META_DATA = "Meta Data"
TIME_SERIES = "Time Series (Daily)"

# Leaf names of the quote response, in response order.
META_FIELDS = (
    "1. Information",
    "2. Symbol",
    "3. Last Refreshed",
    "4. Output Size",
    "5. Time Zone",
)
BAR_FIELDS = ("1. open", "2. high", "3. low", "4. close", "5. volume")

QUOTE_META = T.StructType([T.StructField(f, T.StringType()) for f in META_FIELDS])
QUOTE_BAR_TEXT = T.StructType([T.StructField(f, T.StringType()) for f in BAR_FIELDS])

# One quote response: metadata plus a date-keyed map of bars with text leaves.
QUOTE_SNAPSHOT = T.StructType(
    [
        T.StructField(META_DATA, QUOTE_META),
        T.StructField(TIME_SERIES, T.MapType(T.StringType(), QUOTE_BAR_TEXT)),
    ]
)

# The raw quote collection: the same response with plain column names.
RAW_QUOTE_META = T.StructType(
    [
        T.StructField("information", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("last_refreshed", T.StringType()),
        T.StructField("output_size", T.StringType()),
        T.StructField("time_zone", T.StringType()),
    ]
)
RAW_QUOTE_BAR = T.StructType(
    [
        T.StructField("open", T.StringType()),
        T.StructField("high", T.StringType()),
        T.StructField("low", T.StringType()),
        T.StructField("close", T.StringType()),
        T.StructField("volume", T.StringType()),
    ]
)

BARS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

PUBLIC_METRICS = T.StructType(
    [
        T.StructField("retweet_count", T.LongType()),
        T.StructField("like_count", T.LongType()),
    ]
)

# A tweet record as a search response delivers it (ids stay text).
RAW_TWEET = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("author_id", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("public_metrics", PUBLIC_METRICS),
        T.StructField("lang", T.StringType()),
        T.StructField("is_retweet", T.BooleanType()),
    ]
)

# A forum post as a hot listing delivers it; epochs may carry a fraction.
RAW_POST = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("comments", T.LongType()),
        T.StructField("created_utc", T.DoubleType()),
        T.StructField("url", T.StringType()),
        T.StructField("selftext", T.StringType()),
        T.StructField("subreddit", T.StringType()),
    ]
)

PROCESSED_TWEET_COLUMNS = (
    "id",
    "text",
    "author_id",
    "retweets",
    "likes",
    "lang",
    "created_ts",
    "processed_at",
    "hashtags",
)

PROCESSED_POST_COLUMNS = (
    "id",
    "title",
    "author",
    "score",
    "comments",
    "url",
    "selftext",
    "subreddit",
    "created_ts",
    "processed_at",
)
