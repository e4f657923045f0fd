-- uses: tweet_times
-- Raw records, distinct tweets and distinct authors per UTC hour of creation.
SELECT date_trunc('hour', created_ts) AS window_start, count(*) AS records,
       count(DISTINCT id) AS tweets, count(DISTINCT author_id) AS authors
FROM tweet_times WHERE created_ts IS NOT NULL GROUP BY 1
