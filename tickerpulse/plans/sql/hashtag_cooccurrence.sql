-- uses: tweet_tags
-- Tweets per unordered pair of co-used hashtags.
WITH t AS (SELECT id, unnest(tags) AS tag FROM tweet_tags)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS tweets
FROM t a JOIN t b ON a.id = b.id AND a.tag < b.tag GROUP BY 1, 2
