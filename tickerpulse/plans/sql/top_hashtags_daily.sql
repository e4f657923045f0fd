-- uses: tweet_tags
-- The ten most used hashtags per day.
WITH t AS (SELECT CAST(created_ts AS DATE) AS day, unnest(tags) AS hashtag FROM tweet_tags WHERE created_ts IS NOT NULL),
c AS (SELECT day, hashtag, count(*) AS tweets FROM t GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY tweets DESC, hashtag) AS rank FROM c)
SELECT day, rank::INTEGER AS rank, hashtag, tweets FROM r WHERE rank <= 10
