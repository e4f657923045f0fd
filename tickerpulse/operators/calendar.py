"""Trading calendar: exchange-local dates and the next trading day.

The calendar is the set of dates the calendar symbol (SPY) traded.  Mapping a
date to the first trading date on or after it is an as-of lookup; it is
turned into an equi-join by expanding the calendar into one row per
calendar day, whose number is bounded by the span of time covered, not by
the number of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


EXCHANGE_ZONE = "America/New_York"


def local_date(ts: str = "created_ts", zone: str = EXCHANGE_ZONE):
    """Calendar date of a UTC instant in the exchange's zone (daylight saving applied)."""
    return F.to_date(F.from_utc_timestamp(F.col(ts), zone))


def trading_day_map(calendar: DataFrame) -> DataFrame:
    """(day, trading_date) for every calendar day from the first to the last trading date.

    Each trading date t covers the days after the previous trading date up
    to t itself, so the map has one row per calendar day of the span.
    """
    dates = calendar.select("date").distinct()
    # One row per trading date: an ordered scan over a calendar-sized set.
    prev = F.lag("date").over(Window.orderBy("date"))
    spans = dates.select(F.coalesce(F.date_add(prev, 1), F.col("date")).alias("lo"), F.col("date").alias("trading_date"))
    return spans.select(F.explode(F.sequence("lo", "trading_date")).alias("day"), "trading_date")


def calendar_positions(calendar: DataFrame) -> DataFrame:
    """(date, pos): 1-based position of each trading date in the calendar."""
    return calendar.select("date").distinct().withColumn("pos", F.row_number().over(Window.orderBy("date")))


def align_to_trading_day(records: DataFrame, calendar: DataFrame, ts: str = "created_ts") -> DataFrame:
    """Add ``local_date`` and ``trading_date`` to records with a non-null ``ts``.

    Days before the first trading date map to it (a scalar subquery); days
    after the last map to null.  The records are read once: the map comes
    from the calendar alone and has one row per calendar day, so adaptive
    execution broadcasts it once its size is measured.
    """
    first = calendar.agg(F.min("date")).scalar()
    dated = records.filter(F.col(ts).isNotNull()).withColumn("local_date", local_date(ts))
    mapping = trading_day_map(calendar).withColumnRenamed("day", "local_date")
    joined = dated.join(mapping, "local_date", "left")
    early = F.col("local_date") < first
    return joined.withColumn("trading_date", F.when(early, first).otherwise(F.col("trading_date")))
