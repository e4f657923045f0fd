"""Column functions and row-level operators on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickerpulse import functions as TF
from tickerpulse.operators import quotes as QT


def one(spark, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema)


def test_parse_volume(spark):
    rows = spark.createDataFrame([("3000000000",), ("1.5",), ("123.0",), ("",), ("None",), (None,), (" 42 ",)], "v string")
    got = [r[0] for r in rows.select(TF.parse_volume("v")).collect()]
    assert got == [3000000000, None, None, None, None, None, 42]


def test_parse_volume_strict_rejects_fraction(spark):
    with pytest.raises(Exception):
        one(spark, "1.5").select(TF.parse_volume("v", strict=True)).collect()


def test_parse_price(spark):
    rows = spark.createDataFrame([("328.1700",), ("N/A",), ("",), (None,)], "v string")
    assert [r[0] for r in rows.select(TF.parse_price("v")).collect()] == [328.17, None, None, None]


def test_parse_trade_date(spark):
    rows = spark.createDataFrame([("2024-02-29",), ("2024-02-30",), ("2024-2-3",), (None,)], "v string")
    got = [r[0] for r in rows.select(TF.parse_trade_date("v")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None]


def test_parse_timestamp_forms(spark):
    texts = [
        "2024-01-01T10:00:00Z",
        "2024-01-01 10:00:00+00:00",
        "2024-01-01T10:00:00.000Z",
        "2024-01-01 12:00:00+02:00",
        "None", "N/A", "", None, "ayer", "01/06/2024 10:00", "2024-02-30T10:00:00Z", "2024-01-01T10:00:00+00:00",
    ]
    rows = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in rows.select(TF.parse_timestamp("v")).collect()]
    ten = dt.datetime(2024, 1, 1, 10, 0, 0)
    assert got[:4] == [ten, ten, ten, ten]
    assert got[4:] == [None] * 8


def test_epoch_drops_fraction(spark):
    got = one(spark, 1700000000.9, "v double").select(TF.epoch_to_timestamp("v")).first()[0]
    assert got == dt.datetime(2023, 11, 14, 22, 13, 20)


def test_epoch_round_trip_in_other_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        back = one(spark, 1699165800.0, "v double").select(F.unix_seconds(TF.epoch_to_timestamp("v"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert back == 1699165800


def test_hashtags_ascii_and_unicode(spark):
    df = spark.createDataFrame([("#Inversión #a_1 #a_1 x#y $SPY #ñu",), ("sin etiquetas",), (None,)], "t string")
    ascii_tags = [r[0] for r in df.select(TF.extract_hashtags("t")).collect()]
    assert ascii_tags == [["Inversi", "a_1", "a_1", "y"], [], None]
    uni = df.select(TF.extract_hashtags("t", unicode=True)).first()[0]
    assert uni == ["Inversión", "a_1", "a_1", "y", "ñu"]


def test_cashtags(spark):
    df = one(spark, "$SPY up, $spy again, $QQQQQQ no, $AB1 no, $Xé no, ($VOO) yes, $$IVV")
    assert sorted(df.select(TF.cashtags("v")).first()[0]) == ["IVV", "SPY", "VOO"]


def test_fetch_stamp_and_subreddit(spark):
    names = ["SPY_20240103_080000.json", "stocks_posts_20240103_080000.json", "twitter_20240105_061018.txt", "x.json"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = df.select(TF.fetch_stamp("n"), TF.subreddit_from_file_name("n")).collect()
    assert got[0][0] == dt.datetime(2024, 1, 3, 8, 0, 0)
    assert got[1][1] == "stocks"
    assert got[2][0] == dt.datetime(2024, 1, 5, 6, 10, 18)
    assert got[3][0] is None and got[0][1] is None


def test_snapshot_name_and_format(spark):
    df = one(spark, dt.datetime(2024, 6, 1, 8, 0, 0), "v timestamp")
    name, text = df.select(TF.snapshot_name("twitter_sp500", "v"), TF.format_timestamp("v")).first()
    assert name == "twitter_sp500_20240601_080000.json"
    assert text == "2024-06-01 08:00:00+00:00"


def test_payload_status(spark):
    # Made-up response bodies for the test, some deliberately truncated or malformed.
    bodies = [
        '{"Note": "x"}',
        "{oops",
        '{"Meta Data": {"2. Symbol": "SPY"}, "Time Series (Daily)": {}}',
        '{"Meta Data": {"2. Symbol": "SPY"}, "Time Series (Daily)": null}',
        "[1, 2]",
        '{"Time Series (Daily)": {"2024-01-02": {"1. open": "1"',
        None,
    ]
    df = spark.createDataFrame([(i, f"f{i}.json", b) for i, b in enumerate(bodies)], "file_id long, file_name string, body string")
    got = [(r.status, r.entries) for r in QT.validate_quote_payloads(df).orderBy("file_id").collect()]
    assert got == [
        ("missing_series", None), ("malformed", None), ("ok", 0), ("ok", 0),
        ("malformed", None), ("malformed", None), ("malformed", None),
    ]


def test_quote_bars_keep_repeats_and_null_leaves(spark):
    # A made-up response with deliberately unreadable leaves and an impossible date.
    body = (
        '{"Meta Data": {"2. Symbol": "spy "}, "Time Series (Daily)": {'
        '"2024-01-02": {"1. open": "1.5", "2. high": "None", "3. low": "", "4. close": "2", "5. volume": "123.0"},'
        '"2024-02-30": {"1. open": "1", "2. high": "1", "3. low": "1", "4. close": "1", "5. volume": "7"}}}'
    )
    df = spark.createDataFrame([(1, "SPY_20240103_000000.json", body), (2, "SPY_20240103_000000.json", body)],
                               "file_id long, file_name string, body string")
    bars = QT.quote_bars(df).collect()
    assert len(bars) == 4
    first = [b for b in bars if b.date is not None][0]
    assert (first.symbol, first.open, first.high, first.low, first.close, first.volume) == ("spy ", 1.5, None, None, 2.0, None)
    assert sum(b.date is None for b in bars) == 2


def test_nfc_words(spark):
    decomposed = "Caída CAÍDA caida"
    words = one(spark, decomposed).select(TF.word_tokens("v")).first()[0]
    assert words == ["caída", "caída", "caida"]


def test_conform_schema(spark):
    from pyspark.sql import types as T

    from tickerpulse.operators.quality import conform_schema

    df = spark.createDataFrame([("1", "12", "x"), ("2", "n/a", "y")], "id string, score string, extra string")
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("score", T.LongType()),
                           T.StructField("comments", T.LongType())])
    out = conform_schema(df, schema)
    assert out.columns == ["id", "score", "comments", "extra"]
    assert dict(out.dtypes)["comments"] == "bigint"
    assert [tuple(r) for r in out.orderBy("id").collect()] == [("1", 12, None, "x"), ("2", None, None, "y")]
