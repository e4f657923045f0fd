"""Daily-quote snapshots: validation, flattening into typed bars, previews.

A quote response is one JSON object: ``Meta Data`` (symbol and friends) and
``Time Series (Daily)``, a date-keyed object of bars whose leaves are text.
The series is declared as a map so that ``explode`` emits one row per date
whatever dates a response holds; every step is a narrow projection, so the
whole flattening runs in one code-generated stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse import schemas as S
from tickerpulse.functions import (
    decode_json,
    fetch_stamp,
    parse_price,
    parse_trade_date,
    parse_volume,
)

OK = "ok"
MISSING_SERIES = "missing_series"
MALFORMED = "malformed"

BAR_COLUMNS = ("symbol", "date", "open", "high", "low", "close", "volume")


def payload_status(body: Column | str) -> Column:
    """'malformed' unless the body is one whole JSON object; then 'ok' when it
    has the daily-series key (even empty or null) and 'missing_series' if not."""
    text = F.col(body) if isinstance(body, str) else body
    keys = F.json_object_keys(text)
    # Text after the object goes unnoticed unless the body is read as the only entry of an array.
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    whole = F.coalesce(keys.isNotNull() & alone & text.rlike(r"\}\s*$"), F.lit(False))
    return (
        F.when(~whole, F.lit(MALFORMED))
        .when(F.array_contains(keys, S.TIME_SERIES), F.lit(OK))
        .otherwise(F.lit(MISSING_SERIES))
    )


def validate_quote_payloads(files: DataFrame, body: str = "body") -> DataFrame:
    """Classify each landed response before parsing it.

    Adds ``status``, ``symbol`` (as written, null when absent) and
    ``entries`` (series size for ok bodies, 0 for an empty or null series,
    null otherwise).  Keeps every input column except the body.
    """
    snap = decode_json(body, S.QUOTE_SNAPSHOT)
    status = payload_status(body)
    return (
        files.withColumn("_status", status)
        .withColumn("_snap", snap)
        .select(
            *[c for c in files.columns if c != body],
            F.col("_status").alias("status"),
            F.col("_snap")[S.META_DATA]["2. Symbol"].alias("symbol"),
            F.when(
                F.col("_status") == OK,
                F.coalesce(F.size(F.col("_snap")[S.TIME_SERIES]), F.lit(0)).cast("int"),
            ).alias("entries"),
        )
    )


def decode_snapshots(files: DataFrame, body: str = "body") -> DataFrame:
    """Decode the bodies of valid responses into a ``snapshot`` struct column."""
    return files.filter(payload_status(body) == OK).select(
        *[c for c in files.columns if c != body],
        decode_json(body, S.QUOTE_SNAPSHOT).alias("snapshot"),
    )


def extract_symbol(snapshots: DataFrame, snapshot: str = "snapshot") -> DataFrame:
    """Lift the ticker out of the nested metadata into ``symbol``."""
    return snapshots.withColumn("symbol", F.col(snapshot)[S.META_DATA]["2. Symbol"])


def unnest_daily_series(snapshots: DataFrame, snapshot: str = "snapshot") -> DataFrame:
    """One row per series entry (``day_key``, ``bar``); none for an empty or null series."""
    keep = [c for c in snapshots.columns if c != snapshot]
    return snapshots.select(*keep, F.explode(F.col(snapshot)[S.TIME_SERIES]).alias("day_key", "bar"))


def project_ohlcv(entries: DataFrame) -> DataFrame:
    """Type a series entry into the bar columns; unreadable leaves become null."""
    keep = [c for c in entries.columns if c not in ("day_key", "bar", "symbol")]
    bar = F.col("bar")
    return entries.select(
        F.col("symbol"),
        parse_trade_date("day_key").alias("date"),
        parse_price(bar["1. open"]).alias("open"),
        parse_price(bar["2. high"]).alias("high"),
        parse_price(bar["3. low"]).alias("low"),
        parse_price(bar["4. close"]).alias("close"),
        parse_volume(bar["5. volume"]).alias("volume"),
        *keep,
    )


def quotes_pipeline(snapshots: DataFrame, snapshot: str = "snapshot") -> DataFrame:
    """Decoded snapshots to daily bars (symbol, date, open, high, low, close, volume)."""
    return (
        snapshots.transform(extract_symbol, snapshot)
        .transform(unnest_daily_series, snapshot)
        .transform(project_ohlcv)
        .select(*BAR_COLUMNS)
    )


def bars_with_fetch(files: DataFrame, body: str = "body") -> DataFrame:
    """Bars of every valid response with the file they came from.

    Adds ``file_id``, ``file_name`` and ``fetched_at``, the UTC fetch stamp
    of the file name, to the bar columns.
    """
    snaps = decode_snapshots(files.select("file_id", "file_name", body), body)
    return (
        snaps.transform(extract_symbol)
        .transform(unnest_daily_series)
        .transform(project_ohlcv)
        .withColumn("fetched_at", fetch_stamp("file_name"))
    )


def quote_bars(files: DataFrame, body: str = "body") -> DataFrame:
    """The quote job's output: typed bars of every valid response, repeats kept."""
    return bars_with_fetch(files, body).select(*BAR_COLUMNS)


def quote_rejects(files: DataFrame, body: str = "body") -> DataFrame:
    """Responses that give no bars, with their status, for quarantine."""
    return files.select(
        "file_id", "file_name", payload_status(body).alias("status")
    ).filter(F.col("status") != OK)


def select_symbols(bars: DataFrame, symbols: Iterable[str] = ("SPY",)) -> DataFrame:
    """Restrict bars to the requested tickers."""
    return bars.filter(F.col("symbol").isin(list(symbols)))


def latest_bars(bars: DataFrame, n: int = 10) -> DataFrame:
    """The n newest bars across symbols, numbered by ``rank``.

    Spark plans the ordered limit as a per-partition top-n followed by a
    merge of n rows per partition, so no full sort or shuffle of the input.
    """
    order = [
        F.col("date").desc_nulls_last(),
        F.col("symbol").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in ("open", "high", "low", "close", "volume")],
    ]
    top = bars.select(*BAR_COLUMNS).orderBy(*order).limit(n)
    # n rows at most: numbering them in one partition is free.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *BAR_COLUMNS)


def compact_series(bars: DataFrame, n: int = 100) -> DataFrame:
    """The last n bars per symbol, as a compact daily-series response holds."""
    w = Window.partitionBy("symbol").orderBy(F.col("date").desc_nulls_last())
    return bars.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")
