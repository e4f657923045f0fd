-- uses: posts_latest_version
-- Daily forum posts and distinct authors per cashtag symbol in title and body.
WITH m AS (
  SELECT CAST(created_ts AS DATE) AS day, author,
         unnest(list_distinct(list_transform(
           list_filter(regexp_extract_all(coalesce(title, '') || ' ' || coalesce(selftext, ''), '\$[\p{L}\p{N}]*'),
                       lambda s: regexp_full_match(s, '\$[A-Za-z]{1,5}')),
           lambda s: upper(substr(s, 2))))) AS symbol
  FROM posts_latest_version WHERE created_ts IS NOT NULL)
SELECT day, symbol, count(*) AS posts, count(DISTINCT author) AS authors FROM m GROUP BY 1, 2
