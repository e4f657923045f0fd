-- uses: tweet_times
-- Distinct tweets per UTC hour of creation and lower-cased hashtag.
WITH t AS (
  SELECT date_trunc('hour', created_ts) AS window_start, id,
         unnest(list_distinct(list_transform(regexp_extract_all(text, '#([A-Za-z0-9_]+)', 1), lambda x: lower(x)))) AS hashtag
  FROM tweet_times WHERE created_ts IS NOT NULL),
d AS (SELECT DISTINCT window_start, hashtag, id FROM t)
SELECT window_start, hashtag, count(*) AS tweets FROM d GROUP BY 1, 2
