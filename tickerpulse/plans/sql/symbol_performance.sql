-- uses: bars_latest_version, daily_returns
-- Return, drawdown, volatility, beta and tracking error of each symbol against SPY.
WITH p AS (
  SELECT symbol, date, close, close / max(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS drawdown
  FROM bars_latest_version WHERE close > 0),
s AS (
  SELECT symbol, min(date) AS first_date, max(date) AS last_date,
         arg_max(close, date) / arg_min(close, date) - 1 AS total_return, min(drawdown) AS max_drawdown
  FROM p GROUP BY symbol),
r AS (SELECT symbol, date, daily_return AS r FROM daily_returns WHERE daily_return IS NOT NULL),
v AS (SELECT symbol, stddev_samp(r) * sqrt(252) AS volatility FROM r GROUP BY symbol),
c AS (
  SELECT r.symbol, count(*) AS n, covar_pop(r.r, i.r) AS cov, var_pop(i.r) AS var,
         stddev_samp(r.r - i.r) * sqrt(252) AS te
  FROM r JOIN r i ON i.symbol = 'SPY' AND i.date = r.date GROUP BY r.symbol)
SELECT s.*, v.volatility, CASE WHEN c.n >= 30 AND c.var <> 0 THEN c.cov / c.var END AS beta,
       CASE WHEN c.n >= 30 THEN c.te END AS tracking_error
FROM s LEFT JOIN v USING (symbol) LEFT JOIN c USING (symbol)
