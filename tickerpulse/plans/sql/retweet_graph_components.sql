-- uses: tweets_latest_version
-- Groups of accounts linked by retweets: the least label spreads along edges until none changes.
WITH RECURSIVE r AS (
  SELECT author_id AS s, '@' || lower(regexp_extract(text, '^RT @([A-Za-z0-9_]+):', 1)) AS d
  FROM tweets_latest_version
  WHERE author_id IS NOT NULL AND regexp_extract(text, '^RT @([A-Za-z0-9_]+):', 1) <> ''),
e AS (SELECT s, d FROM r UNION SELECT d, s FROM r),
spread(i, node, c, moved) AS (
  SELECT 0, s, s, true FROM (SELECT DISTINCT s FROM e)
  UNION ALL
  SELECT * FROM (
    WITH cur AS (SELECT * FROM spread),
    near AS (SELECT e.s AS node, min(cur.c) AS c FROM e JOIN cur ON cur.node = e.d GROUP BY 1)
    SELECT cur.i + 1, node, least(cur.c, near.c), near.c < cur.c FROM cur JOIN near USING (node)
    WHERE (SELECT bool_or(moved) FROM cur)))
SELECT node, c AS component, count(*) OVER (PARTITION BY c) AS size
FROM spread WHERE i = (SELECT max(i) FROM spread)
