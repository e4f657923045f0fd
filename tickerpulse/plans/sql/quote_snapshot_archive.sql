-- uses: quote_status, quote_bars_with_fetch
-- Valid quote responses per fetch month: files, symbols, series entries and total volume.
WITH f AS (
  SELECT file_id,
         try_strptime(regexp_extract(file_name, '([0-9]{8}_[0-9]{6})[^0-9]*$', 1), '%Y%m%d_%H%M%S') AS fetched_at,
         upper(trim(json_extract_string(body, '$."Meta Data"."2. Symbol"'))) AS symbol
  FROM quote_status WHERE status = 'ok'),
e AS (SELECT file_id, count(*) AS entries, sum(volume) AS volume FROM quote_bars_with_fetch GROUP BY file_id)
SELECT CAST(date_trunc('month', fetched_at) AS DATE) AS month, count(*) AS snapshots, count(DISTINCT symbol) AS symbols,
       CAST(coalesce(sum(entries), 0) AS BIGINT) AS entries, CAST(sum(volume) AS BIGINT) AS total_volume
FROM f LEFT JOIN e USING (file_id) GROUP BY 1
