-- uses: bars_latest_version
-- Calendar dates inside each symbol's span without a bar.
WITH cal AS (SELECT DISTINCT date FROM bars_latest_version WHERE symbol = 'SPY'),
span AS (SELECT symbol, min(date) AS lo, max(date) AS hi FROM bars_latest_version GROUP BY symbol)
SELECT s.symbol, c.date AS missing_date
FROM span s JOIN cal c ON c.date BETWEEN s.lo AND s.hi
WHERE NOT EXISTS (SELECT 1 FROM bars_latest_version b WHERE b.symbol = s.symbol AND b.date = c.date)
