-- uses: daily_returns
-- Annualised 20-row sample volatility of daily returns.
WITH k AS (SELECT symbol, date, daily_return FROM daily_returns WHERE daily_return IS NOT NULL)
SELECT symbol, date, daily_return,
  CASE WHEN count(*) OVER w = 20 THEN stddev_samp(daily_return) OVER w * sqrt(252) END AS volatility_20
FROM k
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
