-- uses: tweet_times
-- Counters at each tweet's first and last fetch.
WITH f AS (SELECT DISTINCT id, file_name, fetched_at, retweets, likes FROM tweet_times)
SELECT id, count(*) AS n_fetches,
       arg_min_null(fetched_at, row(fetched_at, file_name)) AS first_fetched_at,
       arg_max_null(fetched_at, row(fetched_at, file_name)) AS last_fetched_at,
       arg_min_null(retweets, row(fetched_at, file_name)) AS first_retweets,
       arg_max_null(retweets, row(fetched_at, file_name)) AS last_retweets,
       arg_min_null(likes, row(fetched_at, file_name)) AS first_likes,
       arg_max_null(likes, row(fetched_at, file_name)) AS last_likes
FROM f GROUP BY id
