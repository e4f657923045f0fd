"""Studies of prices and social activity on small histories worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tickerpulse.operators.studies import author_track_record, mention_event_study, mood_strategy_backtest

START = dt.date(2024, 1, 1)


def _day(n: int) -> dt.date:
    return START + dt.timedelta(days=n)


def test_backtest_multiplies_held_days_only(spark):
    rows = [
        ("A", _day(0), 0.5, 0.10),
        ("A", _day(1), 1e-12, 0.50),
        ("A", _day(2), 0.2, -0.50),
        ("A", _day(3), None, 1.00),
        ("A", _day(4), 0.2, None),
        ("B", _day(0), -1.0, -0.20),
    ]
    mornings = spark.createDataFrame(rows, "symbol string, date date, tweet_sentiment double, next_return double")
    a, b = mood_strategy_backtest(mornings).orderBy("symbol").collect()
    assert (a["days"], a["days_held"], a["last_date"]) == (4, 2, _day(3))
    assert a["strategy_return"] == pytest.approx(1.1 * 0.5 - 1)
    assert a["hold_return"] == pytest.approx(1.1 * 1.5 * 0.5 * 2 - 1)
    assert a["max_drawdown"] == pytest.approx(-0.5)
    assert (b["days_held"], b["strategy_return"], b["max_drawdown"]) == (0, 0.0, 0.0)


def test_event_needs_its_whole_history_and_is_measured_against_the_index(spark):
    returns = spark.createDataFrame(
        [(s, _day(n), r) for n in range(30) for s, r in (("SPY", 0.01), ("A", 0.03 if n == 25 else 0.01))],
        "symbol string, date date, daily_return double",
    )
    mentions = spark.createDataFrame(
        [("A", _day(n), 3 if n in (10, 24) else 1) for n in range(30)], "symbol string, date date, mentions bigint"
    )
    study = {r["offset"]: r for r in mention_event_study(returns, mentions).collect()}
    assert sorted(study) == list(range(-5, 6))
    assert study[1]["mean_return"] == pytest.approx(0.02) and study[1]["events"] == 1
    assert study[1]["std_error"] is None
    assert study[0]["mean_return"] == pytest.approx(0)
    assert study[5]["cumulative_return"] == pytest.approx(0.02)


def test_event_study_without_events_has_every_offset(spark):
    returns = spark.createDataFrame([], "symbol string, date date, daily_return double")
    mentions = spark.createDataFrame([], "symbol string, date date, mentions bigint")
    study = mention_event_study(returns, mentions).collect()
    assert len(study) == 11 and all(r["events"] == 0 and r["cumulative_return"] is None for r in study)


def test_track_record_takes_only_the_next_return(spark):
    # Made up for the test.
    noon = dt.datetime(2024, 1, 2, 17)
    tweets = spark.createDataFrame(
        [
            ("ann", noon, None, "$A up, $B too", 0.5),
            ("ann", noon, False, "$A down", -0.5),
            ("bob", noon, True, "$A up", 0.5),
            ("cid", noon, False, "$C flat next", 0.5),
            ("dan", noon, False, "$A neither", 1e-12),
        ],
        "author_id string, created_ts timestamp, is_retweet boolean, text string, sentiment double",
    )
    returns = spark.createDataFrame(
        [("A", _day(0), None), ("A", _day(1), 0.9), ("A", _day(4), 0.1), ("B", _day(3), -0.3), ("B", _day(4), 0.8),
         ("C", _day(2), 0.0), ("C", _day(3), 0.4)],
        "symbol string, date date, daily_return double",
    )
    calendar = spark.createDataFrame([(_day(n),) for n in range(5)], "date date")
    rows = author_track_record(tweets, returns, calendar).collect()
    assert [(r["author_id"], r["calls"], r["hits"]) for r in rows] == [("ann", 3, 1)]
    assert rows[0]["mean_gain"] == pytest.approx((0.1 - 0.3 - 0.1) / 3)
