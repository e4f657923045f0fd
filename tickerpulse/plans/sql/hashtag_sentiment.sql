-- uses: tweet_tags, tweet_lexicon_sentiment
-- Mean sentiment of the tweets carrying each hashtag.
WITH t AS (SELECT id, unnest(tags) AS hashtag FROM tweet_tags)
SELECT hashtag, count(*) AS tweets, count(s.sentiment) AS scored, avg(s.sentiment) AS mean_sentiment
FROM t LEFT JOIN tweet_lexicon_sentiment s USING (id) GROUP BY hashtag
