-- Status of every landed quote response: ok, missing_series or malformed.
SELECT file_id, file_name, body,
       CASE WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'malformed'
            WHEN list_contains(json_keys(body), 'Time Series (Daily)') THEN 'ok'
            ELSE 'missing_series' END AS status
FROM quote_files
