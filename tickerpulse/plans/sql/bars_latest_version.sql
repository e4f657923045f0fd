-- uses: quote_bars_with_fetch
-- One current bar per (symbol, date): newest fetch stamp, ties to the smallest file_id.
WITH b AS (
  SELECT upper(trim(symbol)) AS symbol, date, open, high, low, close, volume, file_id, file_name, fetched_at
  FROM quote_bars_with_fetch WHERE upper(trim(symbol)) IS NOT NULL AND date IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC NULLS LAST, file_id) AS rn,
         count(DISTINCT file_name) OVER (PARTITION BY symbol, date) AS n_fetches
  FROM b
)
SELECT symbol, date, open, high, low, close, volume, file_id, fetched_at, n_fetches FROM r WHERE rn = 1
