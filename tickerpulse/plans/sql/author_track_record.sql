-- uses: tweets_latest_version, tweet_lexicon_sentiment, symbol_mentions, spy_calendar, daily_returns
-- Per author, how often the next return of a named symbol had the sign of the tweet's mood.
WITH t AS (
  SELECT t.author_id, m.symbol, s.sentiment,
         (SELECT min(date) FROM spy_calendar c
          WHERE c.date >= CAST(timezone('America/New_York', t.created_ts) AS DATE)) AS date
  FROM tweets_latest_version t JOIN tweet_lexicon_sentiment s USING (id)
  JOIN symbol_mentions m ON m.source = 'tweets' AND m.id = t.id
  WHERE t.author_id IS NOT NULL AND t.is_retweet IS NOT TRUE AND abs(s.sentiment) > 1e-9),
n AS (
  SELECT t.*, (SELECT min(r.date) FROM daily_returns r WHERE r.symbol = t.symbol AND r.date > t.date) AS next_date FROM t),
c AS (
  SELECT n.author_id, sign(n.sentiment) * r.daily_return AS gain
  FROM n JOIN daily_returns r ON r.symbol = n.symbol AND r.date = n.next_date WHERE r.daily_return <> 0)
SELECT author_id, count(*) AS calls, count(*) FILTER (gain > 0) AS hits,
       count(*) FILTER (gain > 0) / count(*) AS hit_rate, avg(gain) AS mean_gain
FROM c GROUP BY 1
