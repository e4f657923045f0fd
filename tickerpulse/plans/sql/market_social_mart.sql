-- uses: bars_latest_version, daily_returns, spy_calendar, symbol_mentions, tweet_lexicon_sentiment, post_lexicon_sentiment
-- Bars with their return and the items naming their symbol on that trading day.
WITH m AS (
  SELECT source, id, symbol,
         (SELECT min(date) FROM spy_calendar c
          WHERE c.date >= CAST(timezone('America/New_York', s.created_ts) AS DATE)) AS date
  FROM symbol_mentions s),
t AS (
  SELECT symbol, date, count(*) AS n, avg(sentiment) AS mood
  FROM m JOIN tweet_lexicon_sentiment USING (id) WHERE source = 'tweets' GROUP BY 1, 2),
p AS (
  SELECT symbol, date, count(*) AS n, avg(sentiment) AS mood
  FROM m JOIN post_lexicon_sentiment USING (id) WHERE source = 'posts' GROUP BY 1, 2)
SELECT b.symbol, b.date, b.close, b.volume, r.daily_return, coalesce(t.n, 0) AS tweets, coalesce(p.n, 0) AS posts,
       t.mood AS tweet_sentiment, p.mood AS post_sentiment
FROM bars_latest_version b JOIN daily_returns r USING (symbol, date)
LEFT JOIN t USING (symbol, date) LEFT JOIN p USING (symbol, date)
