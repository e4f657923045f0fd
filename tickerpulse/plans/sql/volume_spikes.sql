-- uses: bars_latest_version
-- Volume above three times the previous 20 rows' mean.
WITH k AS (SELECT symbol, date, volume FROM bars_latest_version WHERE volume IS NOT NULL),
a AS (
  SELECT symbol, date, volume,
    CASE WHEN count(*) OVER w = 20 THEN avg(volume) OVER w END AS avg_20
  FROM k WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT symbol, date, volume, avg_20, volume / avg_20 AS ratio FROM a WHERE volume > 3 * avg_20
