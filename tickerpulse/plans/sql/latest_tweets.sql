-- uses: tweets_job
-- The ten newest processed tweets.
SELECT row_number() OVER (ORDER BY created_ts DESC NULLS LAST, id NULLS LAST, retweets DESC NULLS LAST,
                          likes DESC NULLS LAST)::INTEGER AS rank, *
FROM tweets_job ORDER BY rank LIMIT 10
