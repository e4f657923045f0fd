-- Raw tweets with counters flattened, creation instant parsed and fetch stamp.
SELECT id, text, author_id, created_at,
       CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z')
              OR regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}')
            THEN try_cast(created_at AS TIMESTAMPTZ) END AS created_ts,
       public_metrics.retweet_count AS retweets, public_metrics.like_count AS likes,
       public_metrics, lang, is_retweet, file_name,
       try_strptime(regexp_extract(file_name, '([0-9]{8}_[0-9]{6})[^0-9]*$', 1), '%Y%m%d_%H%M%S') AS fetched_at
FROM raw_tweets
