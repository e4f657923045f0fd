-- uses: tweets_latest_version, tweet_lexicon_sentiment
-- Share of tweets per language with at least one lexicon word.
SELECT coalesce(nullif(lower(trim(v.lang)), ''), 'unknown') AS lang, count(*) AS tweets,
       count(*) FILTER (WHERE s.matched > 0) AS matched,
       (count(*) FILTER (WHERE s.matched > 0)) / count(*) AS share
FROM tweets_latest_version v LEFT JOIN tweet_lexicon_sentiment s USING (id) GROUP BY 1
