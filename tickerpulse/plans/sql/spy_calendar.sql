-- uses: bars_latest_version
-- Trading dates (those of SPY) with their 1-based position.
SELECT date, row_number() OVER (ORDER BY date) AS pos
FROM (SELECT DISTINCT date FROM bars_latest_version WHERE symbol = 'SPY')
