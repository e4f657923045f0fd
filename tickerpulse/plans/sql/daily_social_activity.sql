-- uses: tweets_latest_version, posts_latest_version
-- Items and interactions per platform and day.
SELECT platform, day, count(*) AS items, sum(inter)::BIGINT AS interactions FROM (
  SELECT 'twitter' AS platform, CAST(created_ts AS DATE) AS day, coalesce(retweets, 0) + coalesce(likes, 0) AS inter
  FROM tweets_latest_version WHERE created_ts IS NOT NULL
  UNION ALL
  SELECT 'reddit', CAST(created_ts AS DATE), coalesce(score, 0) + coalesce(comments, 0)
  FROM posts_latest_version WHERE created_ts IS NOT NULL) GROUP BY 1, 2
