-- Every raw post record, once per arrival of its file.
SELECT id, title, author, score, comments, created_utc, url, selftext, subreddit, file_name FROM raw_posts
