-- uses: post_times
-- One current record per post id: newest fetch stamp, ties to the smallest file name.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, file_name) AS rn,
         count(DISTINCT file_name) OVER (PARTITION BY id) AS n_fetches
  FROM post_times)
SELECT id, title, author, score, comments, created_ts, url, selftext, subreddit, fetched_at, n_fetches FROM r WHERE rn = 1
