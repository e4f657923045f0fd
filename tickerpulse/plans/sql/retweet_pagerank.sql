-- uses: tweets_latest_version
-- PageRank (damping 0.85, dangling rank spread evenly) over author -> @handle retweet edges, by 300 power steps.
WITH RECURSIVE e0 AS (
  SELECT author_id AS s, '@' || lower(regexp_extract(text, '^RT @([A-Za-z0-9_]+):', 1)) AS d, count(*)::DOUBLE AS w
  FROM tweets_latest_version
  WHERE author_id IS NOT NULL AND regexp_extract(text, '^RT @([A-Za-z0-9_]+):', 1) <> '' GROUP BY 1, 2),
e AS (SELECT s, d, w / sum(w) OVER (PARTITION BY s) AS p FROM e0),
nodes AS (SELECT s AS node FROM e0 UNION SELECT d FROM e0),
nn AS (SELECT count(*)::DOUBLE AS n FROM nodes),
outs AS (SELECT DISTINCT s AS node FROM e0),
pr(i, node, r) AS (
  SELECT 0, node, 1.0 / (SELECT n FROM nn) FROM nodes
  UNION ALL
  SELECT * FROM (
    WITH cur AS (SELECT * FROM pr),
    dang AS (SELECT coalesce(sum(r), 0) AS dm FROM cur WHERE node NOT IN (SELECT node FROM outs)),
    inflow AS (SELECT e.d AS node, sum(e.p * cur.r) AS f FROM e JOIN cur ON cur.node = e.s GROUP BY e.d)
    SELECT cur.i + 1, cur.node,
           0.15 / (SELECT n FROM nn) + 0.85 * (coalesce(inflow.f, 0) + (SELECT dm FROM dang) / (SELECT n FROM nn))
    FROM cur LEFT JOIN inflow USING (node) WHERE cur.i < 300))
SELECT node, r AS pagerank FROM pr WHERE i = 300
