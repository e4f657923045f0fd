-- uses: tweets_latest_version
-- The 100 most prolific tweet authors.
WITH a AS (
  SELECT author_id, count(*) AS tweets, sum(coalesce(retweets, 0))::BIGINT AS retweets, sum(coalesce(likes, 0))::BIGINT AS likes
  FROM tweets_latest_version WHERE author_id IS NOT NULL GROUP BY author_id)
SELECT * FROM (SELECT row_number() OVER (ORDER BY tweets DESC, author_id)::INTEGER AS rank, * FROM a) WHERE rank <= 100
