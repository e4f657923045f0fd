-- uses: validate_quote_payloads, bars_latest_version
-- Catalogue of every fetched symbol.
WITH ok AS (
  SELECT upper(trim(symbol)) AS symbol, file_name,
         try_strptime(regexp_extract(file_name, '([0-9]{8}_[0-9]{6})[^0-9]*$', 1), '%Y%m%d_%H%M%S') AS fetched_at
  FROM validate_quote_payloads WHERE status = 'ok' AND symbol IS NOT NULL),
s AS (SELECT symbol, count(DISTINCT file_name) AS snapshots, max(fetched_at) AS last_fetched_at FROM ok GROUP BY symbol),
d AS (SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS n_dates FROM bars_latest_version GROUP BY symbol)
SELECT s.symbol, d.first_date, d.last_date, coalesce(d.n_dates, 0) AS n_dates, s.snapshots, s.last_fetched_at
FROM s LEFT JOIN d USING (symbol)
