-- uses: post_times
-- Raw post rows with their first failing check.
SELECT * FROM (
  SELECT id, file_name,
         CASE WHEN created_utc IS NULL THEN 'bad_time'
              WHEN score IS NULL AND comments IS NULL THEN 'no_counters'
              WHEN subreddit IS NULL THEN 'no_subreddit'
              WHEN author IS NULL OR author IN ('None', '[deleted]') THEN 'no_author' END AS reason
  FROM post_times) WHERE reason IS NOT NULL
