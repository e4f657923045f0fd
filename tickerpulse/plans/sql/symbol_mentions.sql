-- uses: tweets_latest_version, posts_latest_version
-- Each symbol an item names by cashtag, once per item.
WITH t AS (
  SELECT 'tweets' AS source, id, author_id AS author, created_ts, text FROM tweets_latest_version
  UNION ALL
  SELECT 'posts', id, CASE WHEN author NOT IN ('None', '[deleted]') THEN author END, created_ts,
         coalesce(title, '') || ' ' || coalesce(selftext, '') FROM posts_latest_version)
SELECT source, id, author, created_ts,
       unnest(list_distinct(list_transform(
         list_filter(regexp_extract_all(text, '\$[\p{L}\p{N}]*'), lambda s: regexp_full_match(s, '\$[A-Za-z]{1,5}')),
         lambda s: upper(substr(s, 2))))) AS symbol
FROM t WHERE created_ts IS NOT NULL
