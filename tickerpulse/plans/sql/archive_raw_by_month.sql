-- Raw rows per source and fetch month.
SELECT source, month, count(*) AS rows FROM (
  SELECT 'tweets' AS source, file_name FROM raw_tweets
  UNION ALL SELECT 'posts', file_name FROM raw_posts)
CROSS JOIN LATERAL (SELECT CAST(date_trunc('month',
  try_strptime(regexp_extract(file_name, '([0-9]{8}_[0-9]{6})[^0-9]*$', 1), '%Y%m%d_%H%M%S')) AS DATE) AS month)
GROUP BY 1, 2
