-- uses: tweets_latest_version
-- Daily '#SP500 lang:es -is:retweet' search over the 7 days before 08:00 UTC, top 50 newest.
WITH d AS (
  SELECT CAST(range AS DATE) AS fetch_date, CAST(range AS TIMESTAMP) + INTERVAL 8 HOUR AS as_of
  FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY)),
m AS (
  SELECT *, CAST(created_ts AS TIMESTAMP) AS ts FROM tweets_latest_version
  WHERE lang = 'es' AND NOT coalesce(is_retweet, false) AND created_ts IS NOT NULL
    AND list_contains(list_transform(regexp_extract_all(text, '#([A-Za-z0-9_]+)', 1), lambda t: lower(t)), 'sp500')),
j AS (
  SELECT d.fetch_date, m.*, row_number() OVER (PARTITION BY d.fetch_date ORDER BY m.ts DESC, m.id) AS rank
  FROM d JOIN m ON m.ts >= d.as_of - INTERVAL 7 DAY AND m.ts < d.as_of)
SELECT fetch_date, rank::INTEGER AS rank, id, text, strftime(ts, '%Y-%m-%d %H:%M:%S') || '+00:00' AS created_at,
       author_id, retweets, likes, lang
FROM j WHERE rank <= 50
