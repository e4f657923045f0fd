-- uses: tweet_times
-- Tweets first collected more than seven days after creation.
WITH f AS (
  SELECT id, arg_min(created_ts, row(fetched_at, file_name)) AS created_ts, min(fetched_at) AS first_fetched_at
  FROM tweet_times WHERE fetched_at IS NOT NULL GROUP BY id)
SELECT id, created_ts, first_fetched_at,
       (epoch(first_fetched_at) - epoch(CAST(created_ts AS TIMESTAMP))) / 3600.0 AS delay_hours
FROM f WHERE created_ts IS NOT NULL
  AND epoch(first_fetched_at) - epoch(CAST(created_ts AS TIMESTAMP)) > 7 * 86400
