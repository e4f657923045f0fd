-- uses: daily_sentiment_index
-- Exponentially weighted daily tweet sentiment (alpha 0.3), by explicit recursion.
WITH RECURSIVE d AS (
  SELECT day, tweet_sentiment, row_number() OVER (ORDER BY day) AS k
  FROM daily_sentiment_index WHERE tweets_scored > 0),
e AS (
  SELECT k, day, tweet_sentiment, tweet_sentiment AS ewma FROM d WHERE k = 1
  UNION ALL
  SELECT d.k, d.day, d.tweet_sentiment, 0.3 * d.tweet_sentiment + 0.7 * e.ewma FROM d JOIN e ON d.k = e.k + 1)
SELECT day, tweet_sentiment, ewma FROM e
