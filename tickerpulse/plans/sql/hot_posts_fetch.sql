-- uses: post_times
-- Daily hot listing of 'investing' at 08:00 UTC: top 50 by score / (2 + age in hours).
WITH d AS (
  SELECT CAST(range AS DATE) AS fetch_date, CAST(range AS TIMESTAMP) + INTERVAL 8 HOUR AS as_of
  FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY)),
p AS (SELECT *, CAST(created_ts AS TIMESTAMP) AS ts FROM post_times WHERE lower(subreddit) = 'investing' AND fetched_at IS NOT NULL),
v AS (
  SELECT d.fetch_date, d.as_of, p.*,
         row_number() OVER (PARTITION BY d.fetch_date, p.id ORDER BY p.fetched_at DESC, p.file_name) AS rn
  FROM d JOIN p ON p.fetched_at <= d.as_of),
c AS (
  SELECT *, score / (2 + (epoch(as_of) - epoch(ts)) / 3600.0) AS rank_value FROM v
  WHERE rn = 1 AND score IS NOT NULL AND ts IS NOT NULL AND ts <= as_of),
r AS (SELECT *, row_number() OVER (PARTITION BY fetch_date ORDER BY rank_value DESC, id) AS rank FROM c)
SELECT fetch_date, rank::INTEGER AS rank, id, title, coalesce(author, 'None') AS author, score, comments,
       created_utc, url, selftext
FROM r WHERE rank <= 50
