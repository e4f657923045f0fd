-- uses: post_times
-- Per post, the earliest fetched record passing the engagement thresholds.
WITH p AS (SELECT * FROM post_times WHERE score > 1000 OR comments > 100),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, file_name) AS rn FROM p)
SELECT id, subreddit, fetched_at AS alert_fetched_at, score, comments FROM r WHERE rn = 1
