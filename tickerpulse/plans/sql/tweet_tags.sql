-- uses: tweets_latest_version
-- Current tweets with their lower-cased hashtags, once per tweet.
SELECT *, list_distinct(list_transform(regexp_extract_all(text, '#([A-Za-z0-9_]+)', 1), lambda t: lower(t))) AS tags
FROM tweets_latest_version
