-- Records per saved social batch file, empty files included.
WITH f AS (
  SELECT folder, file_name, count(*) AS arrivals FROM landing_files
  WHERE folder IN ('twitter', 'reddit') AND file_name LIKE '%.json' GROUP BY 1, 2),
r AS (
  SELECT 'twitter' AS folder, file_name, count(*) AS n FROM raw_tweets GROUP BY file_name
  UNION ALL SELECT 'reddit', file_name, count(*) FROM raw_posts GROUP BY file_name)
SELECT f.folder, f.file_name, f.arrivals, (coalesce(r.n, 0) // f.arrivals)::BIGINT AS records
FROM f LEFT JOIN r USING (folder, file_name)
