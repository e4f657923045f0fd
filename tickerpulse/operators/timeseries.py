"""Market time series over current bars: returns, rolling statistics, resampling.

All windows are partitioned by symbol over *current* bars, which hold one
row per symbol and trading day.  A symbol's partition is therefore bounded
by the length of its history (about 252 rows a year), not by how often it
was fetched: the most-fetched symbol costs no more here than any other.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRADING_DAYS_PER_YEAR = 252


def _by_symbol(frame_start: int | None = None, frame_end: int | None = None):
    w = Window.partitionBy("symbol").orderBy("date")
    if frame_start is not None:
        w = w.rowsBetween(frame_start, frame_end)
    return w


def daily_returns(current_bars: DataFrame) -> DataFrame:
    """Close-to-close return per symbol and date.

    ``prev_close`` is the close of the symbol's previous dated row (null
    included); the return is null when either close is null or the previous
    close is 0.  Date gaps are not filled.
    """
    prev = F.lag("close").over(_by_symbol())
    return (
        current_bars.select("symbol", "date", "close")
        .withColumn("prev_close", prev)
        .withColumn(
            "daily_return",
            F.when(F.col("prev_close") != 0, F.try_divide(F.col("close"), F.col("prev_close")) - 1),
        )
    )


def moving_averages(current_bars: DataFrame, short: int = 20, long: int = 50) -> DataFrame:
    """Simple moving averages of close over the last ``short`` and ``long`` rows."""
    rows = current_bars.select("symbol", "date", "close").filter(F.col("close").isNotNull())

    def sma(n: int):
        w = _by_symbol(-(n - 1), 0)
        return F.when(F.count("close").over(w) == n, F.avg("close").over(w))

    return rows.select("symbol", "date", "close", sma(short).alias(f"sma_{short}"), sma(long).alias(f"sma_{long}"))


def rolling_volatility(returns: DataFrame, n: int = 20) -> DataFrame:
    """Annualised sample standard deviation of the last n daily returns."""
    rows = returns.select("symbol", "date", "daily_return").filter(F.col("daily_return").isNotNull())
    w = _by_symbol(-(n - 1), 0)
    vol = F.when(
        F.count("daily_return").over(w) == n,
        F.stddev_samp("daily_return").over(w) * F.lit(math.sqrt(TRADING_DAYS_PER_YEAR)),
    )
    return rows.withColumn(f"volatility_{n}", vol)


def resample_bars(current_bars: DataFrame, period: str) -> DataFrame:
    """OHLCV bars per symbol and calendar period (``week`` from Monday, or ``month``).

    open is the open of the period's earliest date and close the close of
    its latest (null stays null); high/low/volume ignore nulls.
    """
    start = F.date_trunc(period, F.col("date")).cast("date")
    label = "week_start" if period == "week" else f"{period}_start"
    return current_bars.groupBy("symbol", start.alias(label)).agg(
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("days"),
    )


def volume_spikes(current_bars: DataFrame, n: int = 20, factor: float = 3.0) -> DataFrame:
    """Days whose volume exceeds ``factor`` times the mean of the previous n volumes."""
    rows = current_bars.select("symbol", "date", "volume").filter(F.col("volume").isNotNull())
    w = _by_symbol(-n, -1)
    avg = F.when(F.count("volume").over(w) == n, F.avg("volume").over(w))
    return (
        rows.withColumn(f"avg_{n}", avg)
        .filter(F.col("volume") > F.lit(factor) * F.col(f"avg_{n}"))
        .withColumn("ratio", F.try_divide("volume", F.col(f"avg_{n}")))
    )


def trading_calendar(current_bars: DataFrame, symbol: str = "SPY") -> DataFrame:
    """The trading dates: the dates present for the calendar symbol."""
    return current_bars.filter(F.col("symbol") == symbol).select("date").distinct()


def quote_coverage_gaps(current_bars: DataFrame, calendar_symbol: str = "SPY") -> DataFrame:
    """Calendar dates inside each symbol's history for which it has no bar.

    Each symbol's span expands to its days (bounded by the span, not the
    data), joins the calendar on the date, and anti-joins the symbol's bars.
    """
    cal = trading_calendar(current_bars, calendar_symbol).withColumnRenamed("date", "missing_date")
    spans = current_bars.groupBy("symbol").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = spans.select("symbol", F.explode(F.sequence("lo", "hi")).alias("missing_date"))
    expected = days.join(cal, "missing_date")
    have = current_bars.select("symbol", F.col("date").alias("missing_date"))
    return expected.join(have, ["symbol", "missing_date"], "left_anti").select("symbol", "missing_date")


def symbol_universe(validated: DataFrame, current_bars: DataFrame) -> DataFrame:
    """Catalogue of fetched symbols from valid responses and current bars.

    ``validated`` holds per file: ``file_name``, ``status``, ``symbol`` and
    ``fetched_at``.
    """
    ok = validated.filter(F.col("status") == "ok").withColumn("symbol", F.upper(F.trim("symbol")))
    snaps = ok.filter(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.count_distinct("file_name").alias("snapshots"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    dates = current_bars.groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_dates"),
    )
    return snaps.join(dates, "symbol", "left").select(
        "symbol",
        "first_date",
        "last_date",
        F.coalesce("n_dates", F.lit(0)).alias("n_dates"),
        "snapshots",
        "last_fetched_at",
    )


def symbol_performance(current_bars: DataFrame, index: str = "SPY", min_common: int = 30) -> DataFrame:
    """Performance sheet per symbol, measured against the index fund ``index``.

    Prices of 0 or less are left out of the total return and the worst
    drawdown.  Beta and tracking error compare the returns of the dates that
    symbol and index share; under ``min_common`` such dates both are null.
    """
    prices = current_bars.filter(F.col("close") > 0).select("symbol", "date", "close")
    peak = F.max("close").over(_by_symbol(Window.unboundedPreceding, 0))
    sheet = prices.withColumn("drawdown", F.col("close") / peak - 1).groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        (F.max_by("close", "date") / F.min_by("close", "date") - 1).alias("total_return"),
        F.min("drawdown").alias("max_drawdown"),
    )
    returns = daily_returns(current_bars).filter(F.col("daily_return").isNotNull()).select("symbol", "date", "daily_return")
    of_index = returns.filter(F.col("symbol") == index).select("date", F.col("daily_return").alias("index_return"))
    year = F.lit(math.sqrt(TRADING_DAYS_PER_YEAR))
    enough = F.count("index_return") >= min_common
    risk = returns.join(of_index, "date", "left").groupBy("symbol").agg(
        (F.stddev_samp("daily_return") * year).alias("volatility"),
        F.when(
            enough,
            F.try_divide(
                F.covar_samp("daily_return", "index_return"),
                F.var_samp("index_return"),
            ),
        ).alias("beta"),
        F.when(enough, F.stddev_samp(F.col("daily_return") - F.col("index_return")) * year).alias("tracking_error"),
    )
    return sheet.join(risk, "symbol", "left").select(*sheet.columns, "volatility", "beta", "tracking_error")
