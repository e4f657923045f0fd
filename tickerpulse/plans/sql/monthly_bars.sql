-- uses: bars_latest_version
-- Calendar-month bars.
SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS month_start,
       arg_min_null(open, date) AS open, max(high) AS high, min(low) AS low,
       arg_max_null(close, date) AS close, sum(volume)::BIGINT AS volume, count(*) AS days
FROM bars_latest_version GROUP BY 1, 2
