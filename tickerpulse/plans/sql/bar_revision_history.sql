-- uses: quote_bars_with_fetch
-- Versions of each daily bar with validity intervals.
WITH b AS (
  SELECT upper(trim(symbol)) AS symbol, date, fetched_at, open, high, low, close, volume, file_id
  FROM quote_bars_with_fetch WHERE upper(trim(symbol)) IS NOT NULL AND date IS NOT NULL AND fetched_at IS NOT NULL
), f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date, fetched_at ORDER BY file_id) AS rn FROM b) WHERE rn = 1
), c AS (
  SELECT *, lag(row(open, high, low, close, volume)) OVER (PARTITION BY symbol, date ORDER BY fetched_at) AS prev
  FROM f
), v AS (
  SELECT * FROM c WHERE prev IS NULL OR prev IS DISTINCT FROM row(open, high, low, close, volume)
)
SELECT symbol, date, fetched_at AS valid_from, open, high, low, close, volume,
       lead(fetched_at) OVER (PARTITION BY symbol, date ORDER BY fetched_at) AS valid_to,
       lead(fetched_at) OVER (PARTITION BY symbol, date ORDER BY fetched_at) IS NULL AS is_current
FROM v
