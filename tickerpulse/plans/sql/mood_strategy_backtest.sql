-- uses: morning_forecast_inputs
-- Holding each symbol only after mornings of good mood, against holding it throughout.
WITH d AS (
  SELECT symbol, date, next_return, coalesce(tweet_sentiment > 1e-9, false) AS held
  FROM morning_forecast_inputs WHERE next_return IS NOT NULL),
v AS (
  SELECT *, product(CASE WHEN held THEN 1 + next_return ELSE 1 END) OVER w AS value FROM d
  WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING)),
p AS (
  SELECT *, value / greatest(1, max(value) OVER (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING)) - 1 AS drawdown
  FROM v)
SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS days, count(*) FILTER (held) AS days_held,
       arg_max(value, date) - 1 AS strategy_return, product(1 + next_return) - 1 AS hold_return, min(drawdown) AS max_drawdown
FROM p GROUP BY 1
