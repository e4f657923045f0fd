-- Every hashtag occurrence of every distinct tweet text, with its position.
WITH d AS (SELECT DISTINCT id, text FROM raw_tweets WHERE text IS NOT NULL),
t AS (SELECT id, text, regexp_extract_all(text, '#([A-Za-z0-9_]+)', 1) AS tags FROM d),
u AS (SELECT id, text, unnest(tags) AS hashtag, unnest(range(1, len(tags) + 1)) AS pos FROM t)
SELECT id, text, pos::INTEGER AS pos, hashtag, lower(hashtag) AS tag_lower FROM u
