-- uses: tweet_times
-- One current record per tweet id: newest fetch stamp, ties to the smallest file name.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, file_name) AS rn,
         count(DISTINCT file_name) OVER (PARTITION BY id) AS n_fetches
  FROM tweet_times)
SELECT id, text, author_id, created_ts, retweets, likes, lang, is_retweet, fetched_at, n_fetches FROM r WHERE rn = 1
