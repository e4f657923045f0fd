-- uses: quote_status
-- Every JSON-object quote arrival: file name, metadata and the series as text leaves.
WITH a AS (
  SELECT l.file_id, l.file_name, q.body FROM landing_files l JOIN quote_status q USING (file_id)
  WHERE l.folder = 'alpha' AND l.file_name LIKE '%.json' AND q.status <> 'malformed'),
s AS (SELECT file_id, json_extract(body, '$."Time Series (Daily)"') AS series FROM a),
e AS (SELECT file_id, series, unnest(json_keys(series)) AS k FROM s WHERE json_type(series) = 'OBJECT'),
m AS (
  SELECT file_id, map_from_entries(list({'key': k, 'value': CASE WHEN json_type(json_extract(series, '$."' || k || '"')) = 'OBJECT' THEN {
    'open': json_extract_string(series, '$."' || k || '"."1. open"'),
    'high': json_extract_string(series, '$."' || k || '"."2. high"'),
    'low': json_extract_string(series, '$."' || k || '"."3. low"'),
    'close': json_extract_string(series, '$."' || k || '"."4. close"'),
    'volume': json_extract_string(series, '$."' || k || '"."5. volume"')} END})) AS time_series
  FROM e GROUP BY file_id)
SELECT a.file_name,
  CASE WHEN json_type(json_extract(a.body, '$."Meta Data"')) = 'OBJECT' THEN {
    'information': json_extract_string(a.body, '$."Meta Data"."1. Information"'),
    'symbol': json_extract_string(a.body, '$."Meta Data"."2. Symbol"'),
    'last_refreshed': json_extract_string(a.body, '$."Meta Data"."3. Last Refreshed"'),
    'output_size': json_extract_string(a.body, '$."Meta Data"."4. Output Size"'),
    'time_zone': json_extract_string(a.body, '$."Meta Data"."5. Time Zone"')} END AS meta_data,
  CASE WHEN json_type(s.series) = 'OBJECT' THEN coalesce(m.time_series, MAP {}) END AS time_series
FROM a JOIN s USING (file_id) LEFT JOIN m USING (file_id)
