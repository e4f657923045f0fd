-- uses: tweets_latest_version, posts_latest_version, tweet_lexicon_sentiment, post_lexicon_sentiment
-- Mean tweet and post sentiment per day.
WITH t AS (
  SELECT CAST(v.created_ts AS DATE) AS day, avg(s.sentiment) AS tweet_sentiment, count(s.sentiment) AS tweets_scored
  FROM tweets_latest_version v JOIN tweet_lexicon_sentiment s USING (id) WHERE v.created_ts IS NOT NULL GROUP BY 1),
p AS (
  SELECT CAST(v.created_ts AS DATE) AS day, avg(s.sentiment) AS post_sentiment, count(s.sentiment) AS posts_scored
  FROM posts_latest_version v JOIN post_lexicon_sentiment s USING (id) WHERE v.created_ts IS NOT NULL GROUP BY 1)
SELECT day, tweet_sentiment, coalesce(tweets_scored, 0) AS tweets_scored, post_sentiment, coalesce(posts_scored, 0) AS posts_scored
FROM t FULL OUTER JOIN p USING (day)
WHERE coalesce(tweets_scored, 0) > 0 OR coalesce(posts_scored, 0) > 0
