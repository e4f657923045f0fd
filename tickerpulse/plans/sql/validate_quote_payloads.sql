-- uses: quote_status
-- Status, symbol and entry count of every landed quote response.
SELECT file_id, file_name, status,
       CASE WHEN status <> 'malformed' THEN json_extract_string(body, '$."Meta Data"."2. Symbol"') END AS symbol,
       CASE WHEN status = 'ok' THEN
            CASE WHEN json_type(json_extract(body, '$."Time Series (Daily)"')) = 'OBJECT'
                 THEN len(json_keys(json_extract(body, '$."Time Series (Daily)"'))) ELSE 0 END
       END::INTEGER AS entries
FROM quote_status
