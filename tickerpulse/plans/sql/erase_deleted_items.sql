-- Items that a deletion notice names, by their id or by the author of any of their records.
WITH r AS (
  SELECT 'tweets' AS source, id, author_id AS author FROM raw_tweets
  UNION ALL SELECT 'posts', id, author FROM raw_posts),
h AS (
  SELECT r.source, r.id, n.received_at FROM r JOIN deletion_notices n
  ON n.source = r.source AND ((n.kind = 'item' AND n.target = r.id) OR (n.kind = 'author' AND n.target = r.author)))
SELECT source, id, (SELECT count(*) FROM r WHERE r.source = h.source AND r.id = h.id) AS records,
       CASE WHEN source = 'tweets' THEN (SELECT count(*) FROM tweet_labels l WHERE l.tweet_id = h.id) ELSE 0 END AS labels,
       min(received_at) AS first_notice_at
FROM h GROUP BY source, id
