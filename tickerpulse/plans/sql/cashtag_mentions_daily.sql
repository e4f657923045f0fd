-- uses: tweets_latest_version
-- Daily tweets and distinct authors per cashtag symbol.
WITH m AS (
  SELECT CAST(created_ts AS DATE) AS day, author_id,
         unnest(list_distinct(list_transform(
           list_filter(regexp_extract_all(text, '\$[\p{L}\p{N}]*'), lambda s: regexp_full_match(s, '\$[A-Za-z]{1,5}')),
           lambda s: upper(substr(s, 2))))) AS symbol
  FROM tweets_latest_version WHERE created_ts IS NOT NULL)
SELECT day, symbol, count(*) AS tweets, count(DISTINCT author_id) AS authors FROM m GROUP BY 1, 2
