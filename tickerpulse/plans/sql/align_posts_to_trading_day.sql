-- uses: posts_latest_version, spy_calendar
-- Each post's New York date and the first trading date on or after it.
WITH p AS (
  SELECT id, created_ts, CAST(timezone('America/New_York', created_ts) AS DATE) AS local_date
  FROM posts_latest_version WHERE created_ts IS NOT NULL)
SELECT id, created_ts, local_date, (SELECT min(date) FROM spy_calendar c WHERE c.date >= p.local_date) AS trading_date
FROM p
