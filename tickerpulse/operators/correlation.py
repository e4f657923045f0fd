"""Correlations: returns against sentiment, and returns between symbols."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse.operators.calendar import align_to_trading_day, calendar_positions


def pearson(x: str, y: str):
    """Pearson correlation as an aggregate; null for zero variance instead of an error."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def market_sentiment_correlation(
    returns: DataFrame,
    scored_tweets: DataFrame,
    calendar: DataFrame,
    lags: tuple[int, ...] = (0, 1, 2, 3),
    min_pairs: int = 3,
) -> DataFrame:
    """Correlation of each symbol's daily return with tweet sentiment ``lag`` trading days earlier.

    ``scored_tweets`` holds ``created_ts`` and a non-null ``sentiment``; tweets
    are aligned to trading dates and averaged per date.  Positions follow
    the calendar, so lag 1 is the previous trading date.
    """
    # Calendar-sized sides (one row per trading date): adaptive execution
    # broadcasts them once their shuffle output is measured.
    pos_b = calendar_positions(calendar)
    aligned = align_to_trading_day(scored_tweets.filter(F.col("sentiment").isNotNull()), calendar)
    daily = (
        aligned.filter(F.col("trading_date").isNotNull())
        .groupBy(F.col("trading_date").alias("date"))
        .agg(F.avg("sentiment").alias("s"))
        .join(pos_b, "date")
        .select(F.col("pos").alias("s_pos"), "s")
    )
    r = returns.filter(F.col("daily_return").isNotNull()).join(pos_b, "date")
    lagged = r.select(
        "symbol", "daily_return", "pos", F.explode(F.array(*[F.lit(k) for k in lags])).alias("lag")
    ).withColumn("s_pos", F.col("pos") - F.col("lag"))
    pairs = lagged.join(daily, "s_pos")
    stats = pairs.groupBy("symbol", "lag").agg(
        F.count(F.lit(1)).alias("n"), pearson("daily_return", "s").alias("c")
    )
    base = returns.select("symbol").distinct().select(
        "symbol", F.explode(F.array(*[F.lit(k) for k in lags])).alias("lag")
    )
    return base.join(stats, ["symbol", "lag"], "left").select(
        "symbol",
        F.col("lag").cast("int").alias("lag"),
        F.coalesce("n", F.lit(0)).alias("n"),
        F.when(F.col("n") >= min_pairs, F.col("c")).alias("correlation"),
    )


_PAIR_SCHEMA = T.StructType(
    [
        T.StructField("symbol_a", T.StringType()),
        T.StructField("symbol_b", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("correlation", T.DoubleType()),
    ]
)


def _block_pairs(min_days: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        wide = pdf.pivot_table(index="date", columns="symbol", values="daily_return", aggfunc="first")
        syms = np.array(wide.columns, dtype=object)
        x = wide.to_numpy(dtype=float)
        m = ~np.isnan(x)
        # Centre each series on its own mean to keep the sums well conditioned.
        x = np.where(m, x - np.nanmean(x, axis=0), 0.0)
        mf = m.astype(float)
        n = mf.T @ mf
        sx = x.T @ mf
        sxx = (x * x).T @ mf
        sxy = x.T @ x
        with np.errstate(divide="ignore", invalid="ignore"):
            cov = sxy - sx * sx.T / n
            var_a = sxx - sx * sx / n
            var_b = var_a.T
            scale_a, scale_b = sxx, sxx.T
            corr = cov / np.sqrt(var_a * var_b)
        flat = (var_a <= 1e-12 * scale_a) | (var_b <= 1e-12 * scale_b)
        blocks = pdf.groupby("symbol")["b"].first().reindex(syms).to_numpy()
        lo, hi = pdf["pair_lo"].iat[0], pdf["pair_hi"].iat[0]
        ia, ib = np.nonzero(n >= min_days)
        keep = syms[ia] < syms[ib]
        if lo != hi:
            keep &= blocks[ia] != blocks[ib]
        ia, ib = ia[keep], ib[keep]
        vals = np.where(flat[ia, ib], np.nan, corr[ia, ib])
        return pd.DataFrame(
            {
                "symbol_a": syms[ia],
                "symbol_b": syms[ib],
                "n": n[ia, ib].astype("int64"),
                "correlation": [None if math.isnan(v) else float(v) for v in vals],
            }
        )

    return run


def return_correlation_matrix(returns: DataFrame, min_days: int = 30, block_size: int = 64) -> DataFrame:
    """Pearson correlation of daily returns for every symbol pair with enough common dates.

    Symbols are hashed into blocks of about ``block_size``; each pair of
    blocks is one task that holds the two blocks' return series and forms
    all their pair statistics as matrix products over the common dates.
    No date ever emits all symbol pairs, and every task's input is bounded
    by two blocks' history, whatever the number of symbols.
    """
    r = returns.filter(F.col("daily_return").isNotNull()).select("symbol", "date", "daily_return")
    # The number of blocks, as a scalar subquery: no separate pass over the returns.
    k = r.agg(F.greatest(F.lit(1), F.ceil(F.count_distinct("symbol") / F.lit(block_size))).cast("long")).scalar()
    blocked = r.withColumn("b", F.pmod(F.xxhash64("symbol"), k))
    fanned = blocked.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), k - 1))).select(
        "symbol",
        "date",
        "daily_return",
        "b",
        F.least("b", "other").alias("pair_lo"),
        F.greatest("b", "other").alias("pair_hi"),
    )
    return fanned.groupBy("pair_lo", "pair_hi").applyInPandas(_block_pairs(min_days), _PAIR_SCHEMA)


def symbol_sentiment_correlation(
    returns: DataFrame,
    symbol_daily: DataFrame,
    calendar: DataFrame,
    lags: tuple[int, ...] = (0, 1, 2, 3),
    min_pairs: int = 3,
) -> DataFrame:
    """Correlation of each symbol's return with the sentiment of tweets naming that symbol.

    ``symbol_daily`` holds (symbol, trading_date, mean_sentiment), the mean
    sentiment of tweets whose cashtags name the symbol; lag k pairs the
    return on date t with that sentiment k trading days earlier.
    """
    pos = calendar_positions(calendar)
    s = (
        symbol_daily.filter(F.col("mean_sentiment").isNotNull())
        .join(pos, symbol_daily.trading_date == pos.date)
        .select("symbol", F.col("pos").alias("s_pos"), F.col("mean_sentiment").alias("s"))
    )
    r = returns.filter(F.col("daily_return").isNotNull()).join(pos, "date")
    lagged = r.select(
        "symbol", "daily_return", F.explode(F.array(*[F.lit(k) for k in lags])).alias("lag"), "pos"
    ).withColumn("s_pos", F.col("pos") - F.col("lag"))
    stats = lagged.join(s, ["symbol", "s_pos"]).groupBy("symbol", "lag").agg(
        F.count(F.lit(1)).alias("n"), pearson("daily_return", "s").alias("c")
    )
    base = returns.select("symbol").distinct().select(
        "symbol", F.explode(F.array(*[F.lit(k) for k in lags])).alias("lag")
    )
    return base.join(stats, ["symbol", "lag"], "left").select(
        "symbol",
        F.col("lag").cast("int").alias("lag"),
        F.coalesce("n", F.lit(0)).alias("n"),
        F.when(F.col("n") >= min_pairs, F.col("c")).alias("correlation"),
    )
