-- uses: quote_status
-- Every series entry of every valid response, typed, with its file and fetch stamp.
WITH ok AS (
  SELECT file_id, file_name,
         json_extract_string(body, '$."Meta Data"."2. Symbol"') AS symbol,
         json_extract(body, '$."Time Series (Daily)"') AS series
  FROM quote_status WHERE status = 'ok'
), e AS (
  SELECT file_id, file_name, symbol, series, unnest(json_keys(series)) AS k
  FROM ok WHERE json_type(series) = 'OBJECT'
), leaves AS (
  SELECT file_id, file_name, symbol, k,
         json_extract_string(series, '$."' || k || '"."1. open"') AS o,
         json_extract_string(series, '$."' || k || '"."2. high"') AS h,
         json_extract_string(series, '$."' || k || '"."3. low"') AS l,
         json_extract_string(series, '$."' || k || '"."4. close"') AS c,
         json_extract_string(series, '$."' || k || '"."5. volume"') AS v
  FROM e
)
SELECT symbol,
       CASE WHEN regexp_full_match(k, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(k AS DATE) END AS date,
       try_cast(o AS DOUBLE) AS open, try_cast(h AS DOUBLE) AS high,
       try_cast(l AS DOUBLE) AS low, try_cast(c AS DOUBLE) AS close,
       CASE WHEN regexp_full_match(v, '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(v) AS BIGINT) END AS volume,
       file_id, file_name,
       try_strptime(regexp_extract(file_name, '([0-9]{8}_[0-9]{6})[^0-9]*$', 1), '%Y%m%d_%H%M%S') AS fetched_at
FROM leaves
