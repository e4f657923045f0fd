-- uses: bars_latest_version
-- Close-to-close daily return per symbol.
WITH r AS (
  SELECT symbol, date, close, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev_close
  FROM bars_latest_version)
SELECT symbol, date, close, prev_close,
       CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS daily_return
FROM r
