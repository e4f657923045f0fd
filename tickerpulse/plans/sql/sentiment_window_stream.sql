-- uses: tweets_latest_version, tweet_lexicon_sentiment
-- Mean sentiment over 24-hour windows starting every hour.
WITH s AS (
  SELECT v.created_ts, s.sentiment FROM tweets_latest_version v JOIN tweet_lexicon_sentiment s USING (id)
  WHERE v.created_ts IS NOT NULL AND s.sentiment IS NOT NULL),
w AS (SELECT date_trunc('hour', created_ts) - to_hours(r.k) AS window_start, sentiment FROM s CROSS JOIN range(0, 24) r(k))
SELECT window_start, count(*) AS tweets, avg(sentiment) AS mean_sentiment FROM w GROUP BY 1
