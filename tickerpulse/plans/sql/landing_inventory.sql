-- Daily arrivals per folder: data, junk, late and repeated files.
WITH l AS (
  SELECT *, file_name LIKE '%.json' AS is_json,
         try_strptime(regexp_extract(file_name, '([0-9]{8}_[0-9]{6})[^0-9]*$', 1), '%Y%m%d_%H%M%S') AS stamp,
         row_number() OVER (PARTITION BY folder, file_name ORDER BY arrived_at, file_id) > 1 AS is_repeat
  FROM landing_files)
SELECT folder, CAST(arrived_at AS DATE) AS arrival_date,
       count(*) FILTER (WHERE is_json) AS json_files,
       count(*) FILTER (WHERE NOT is_json) AS junk_files,
       count(*) FILTER (WHERE is_json AND epoch(CAST(arrived_at AS TIMESTAMP)) - epoch(stamp) > 86400) AS late_files,
       count(*) FILTER (WHERE is_repeat) AS repeat_arrivals
FROM l GROUP BY 1, 2
