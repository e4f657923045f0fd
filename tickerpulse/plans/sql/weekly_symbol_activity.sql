-- uses: symbol_mentions
-- Weekly tweets, posts and exact distinct authors naming each symbol.
SELECT symbol, CAST(date_trunc('week', CAST(created_ts AS DATE)) AS DATE) AS week_start,
       count(*) FILTER (source = 'tweets') AS tweets, count(*) FILTER (source = 'posts') AS posts,
       CAST(count(DISTINCT source || ':' || author) AS DOUBLE) AS authors
FROM symbol_mentions GROUP BY 1, 2
