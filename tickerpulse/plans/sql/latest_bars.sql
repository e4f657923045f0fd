-- uses: quotes_job
-- The ten newest bars.
SELECT row_number() OVER (ORDER BY date DESC NULLS LAST, symbol NULLS LAST, open NULLS LAST, high NULLS LAST,
                          low NULLS LAST, close NULLS LAST, volume NULLS LAST)::INTEGER AS rank, *
FROM quotes_job
ORDER BY rank LIMIT 10
