-- uses: daily_returns, spy_calendar, symbol_sentiment_daily
-- Pearson correlation of each symbol's return with its cashtag sentiment 0..3 trading days earlier.
WITH s AS (
  SELECT d.symbol, c.pos, d.mean_sentiment AS s FROM symbol_sentiment_daily d
  JOIN spy_calendar c ON c.date = d.trading_date WHERE d.mean_sentiment IS NOT NULL),
r AS (SELECT d.symbol, d.daily_return, c.pos FROM daily_returns d JOIN spy_calendar c USING (date) WHERE d.daily_return IS NOT NULL),
lags AS (SELECT unnest([0, 1, 2, 3]) AS lag),
syms AS (SELECT DISTINCT symbol FROM daily_returns),
pairs AS (SELECT r.symbol, l.lag, r.daily_return AS x, s.s AS y FROM r CROSS JOIN lags l JOIN s ON s.symbol = r.symbol AND s.pos = r.pos - l.lag)
SELECT syms.symbol, lags.lag::INTEGER AS lag, count(p.x) AS n,
       CASE WHEN count(p.x) >= 3 AND var_samp(p.x) > 0 AND var_samp(p.y) > 0 THEN corr(p.x, p.y) END AS correlation
FROM syms CROSS JOIN lags LEFT JOIN pairs p ON p.symbol = syms.symbol AND p.lag = lags.lag
GROUP BY 1, 2
