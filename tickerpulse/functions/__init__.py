"""Column builders: every function returns a Spark Column made of built-ins.

They run inside whole-stage code generation as plain projections, so they
cost nothing extra when applied to a whole table.  The one exception is
``nfc``, Unicode normalization, which Spark SQL lacks; it is an Arrow-batched
pandas UDF.
"""

from tickerpulse.functions.columns import (
    author_name,
    cashtags,
    decode_json,
    encode_json,
    epoch_to_timestamp,
    extract_hashtags,
    fetch_stamp,
    format_timestamp,
    instant,
    lower_tags,
    normalize_lang,
    parse_price,
    parse_timestamp,
    parse_trade_date,
    parse_volume,
    snapshot_name,
    subreddit_from_file_name,
)
from tickerpulse.functions.text import nfc, word_tokens

__all__ = [
    "author_name",
    "cashtags",
    "decode_json",
    "encode_json",
    "epoch_to_timestamp",
    "extract_hashtags",
    "fetch_stamp",
    "format_timestamp",
    "instant",
    "lower_tags",
    "nfc",
    "normalize_lang",
    "parse_price",
    "parse_timestamp",
    "parse_trade_date",
    "parse_volume",
    "snapshot_name",
    "subreddit_from_file_name",
    "word_tokens",
]
