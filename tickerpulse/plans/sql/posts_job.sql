-- uses: post_times
-- High-engagement posts, repeats kept.
SELECT id, title, author, score, comments, url, selftext, subreddit, created_ts, created_ts AS processed_at
FROM post_times WHERE score > 1000 OR comments > 100
