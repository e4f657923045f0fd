-- uses: posts_latest_version
-- Posts, score and comments per forum and day.
SELECT lower(subreddit) AS subreddit, CAST(created_ts AS DATE) AS day, count(*) AS posts,
       sum(coalesce(score, 0))::BIGINT AS total_score, sum(coalesce(comments, 0))::BIGINT AS total_comments
FROM posts_latest_version WHERE created_ts IS NOT NULL AND subreddit IS NOT NULL GROUP BY 1, 2
