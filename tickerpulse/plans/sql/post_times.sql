-- Raw posts with subreddit recovered, creation instant and fetch stamp.
SELECT id, title, author, score, comments, created_utc, url, selftext,
       coalesce(subreddit, nullif(regexp_extract(file_name, '^(.*?)_posts_', 1), '')) AS subreddit,
       to_timestamp(trunc(created_utc)) AS created_ts, file_name,
       try_strptime(regexp_extract(file_name, '([0-9]{8}_[0-9]{6})[^0-9]*$', 1), '%Y%m%d_%H%M%S') AS fetched_at
FROM raw_posts
