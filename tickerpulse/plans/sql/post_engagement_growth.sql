-- uses: post_times
-- Score and comments at each post's first and last listing.
WITH f AS (SELECT DISTINCT id, file_name, fetched_at, score, comments FROM post_times)
SELECT id, count(*) AS n_fetches,
       arg_min_null(fetched_at, row(fetched_at, file_name)) AS first_fetched_at,
       arg_max_null(fetched_at, row(fetched_at, file_name)) AS last_fetched_at,
       arg_min_null(score, row(fetched_at, file_name)) AS first_score,
       arg_max_null(score, row(fetched_at, file_name)) AS last_score,
       arg_min_null(comments, row(fetched_at, file_name)) AS first_comments,
       arg_max_null(comments, row(fetched_at, file_name)) AS last_comments
FROM f GROUP BY id
