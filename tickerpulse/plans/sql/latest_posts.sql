-- uses: posts_job
-- The ten newest processed posts.
SELECT row_number() OVER (ORDER BY created_ts DESC NULLS LAST, id NULLS LAST, score DESC NULLS LAST,
                          comments DESC NULLS LAST, subreddit NULLS LAST)::INTEGER AS rank, *
FROM posts_job ORDER BY rank LIMIT 10
