-- Fetch-to-arrival delay per folder with nearest-rank percentiles.
WITH l AS (
  SELECT folder,
         CAST(epoch(CAST(arrived_at AS TIMESTAMP)) AS BIGINT)
           - CAST(epoch(try_strptime(regexp_extract(file_name, '([0-9]{8}_[0-9]{6})[^0-9]*$', 1), '%Y%m%d_%H%M%S')) AS BIGINT) AS lag
  FROM landing_files WHERE file_name LIKE '%.json')
SELECT folder, count(*) AS files, min(lag) AS min_lag,
       quantile_disc(lag, 0.5) AS p50_lag, quantile_disc(lag, 0.99) AS p99_lag,
       max(lag) AS max_lag, avg(lag) AS mean_lag
FROM l WHERE lag IS NOT NULL GROUP BY folder
