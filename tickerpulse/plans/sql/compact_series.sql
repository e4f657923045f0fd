-- uses: bars_latest_version
-- The last 100 current bars of every symbol.
SELECT symbol, date, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM bars_latest_version)
WHERE rn <= 100
