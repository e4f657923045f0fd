-- Each tweet id once, with the record of its earliest-arriving file (ties by file name).
WITH l AS (SELECT file_name, min(arrived_at) AS arrived_at FROM landing_files GROUP BY file_name),
r AS (
  SELECT t.*, row_number() OVER (PARTITION BY t.id ORDER BY l.arrived_at NULLS LAST, t.file_name) AS rn
  FROM raw_tweets t LEFT JOIN l USING (file_name))
SELECT id, text, author_id, created_at, public_metrics, lang, is_retweet, file_name FROM r WHERE rn = 1
