-- uses: tweet_times
-- Popular Spanish tweets with their hashtags, repeats kept.
SELECT id, text, author_id, retweets, likes, lang, created_ts, created_ts AS processed_at,
       regexp_extract_all(text, '#([A-Za-z0-9_]+)', 1) AS hashtags
FROM tweet_times WHERE lang = 'es' AND retweets > 10
