-- uses: tweets_latest_version, tweet_lexicon_sentiment, spy_calendar
-- Tweets, distinct authors and mean sentiment per cashtag symbol and trading day.
WITH m AS (
  SELECT id, author_id, CAST(timezone('America/New_York', created_ts) AS DATE) AS local_date,
         unnest(list_distinct(list_transform(
           list_filter(regexp_extract_all(text, '\$[\p{L}\p{N}]*'), lambda s: regexp_full_match(s, '\$[A-Za-z]{1,5}')),
           lambda s: upper(substr(s, 2))))) AS symbol
  FROM tweets_latest_version WHERE created_ts IS NOT NULL),
a AS (SELECT m.*, (SELECT min(date) FROM spy_calendar c WHERE c.date >= m.local_date) AS trading_date FROM m)
SELECT a.symbol, a.trading_date, count(*) AS tweets, count(DISTINCT a.author_id) AS authors,
       count(s.sentiment) AS scored, avg(s.sentiment) AS mean_sentiment
FROM a LEFT JOIN tweet_lexicon_sentiment s USING (id)
WHERE a.trading_date IS NOT NULL GROUP BY 1, 2
