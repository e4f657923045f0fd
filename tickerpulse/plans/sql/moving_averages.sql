-- uses: bars_latest_version
-- 20- and 50-row moving averages of close.
WITH k AS (SELECT symbol, date, close FROM bars_latest_version WHERE close IS NOT NULL)
SELECT symbol, date, close,
  CASE WHEN count(*) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma_20,
  CASE WHEN count(*) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma_50
FROM k
WINDOW w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
