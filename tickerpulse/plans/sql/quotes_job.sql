-- uses: quote_bars_with_fetch
-- The quote job's bars: one row per series entry of every valid response.
SELECT symbol, date, open, high, low, close, volume FROM quote_bars_with_fetch
