-- Every whole record of the saved collector files: the longest beginning that, closed with a bracket, is a JSON array.
WITH ends AS (
  SELECT file_id, folder, file_name, body,
         list_max(list_filter(range(1, length(body) + 1), lambda p: body[p] = '}' AND json_valid(body[:p] || ']'))) AS stop
  FROM collector_files),
saved AS (
  SELECT file_id, folder, file_name, json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY' AS complete,
         CAST(body[:stop] || ']' AS JSON) AS records
  FROM ends WHERE stop IS NOT NULL),
placed AS (SELECT *, unnest(range(CAST(json_array_length(records) AS BIGINT))) AS place FROM saved),
found AS (SELECT file_id, CAST(place + 1 AS INTEGER) AS pos, folder, file_name, complete, json_extract(records, '$[' || place || ']') AS r FROM placed)
SELECT file_id, pos, folder, file_name, complete, r->>'id' AS id,
       CASE folder WHEN 'twitter' THEN r->>'author_id' ELSE r->>'author' END AS author,
       CASE folder WHEN 'twitter' THEN r->>'text' ELSE r->>'title' END AS text,
       CASE folder
         WHEN 'reddit' THEN to_timestamp(floor(CAST(r->>'created_utc' AS DOUBLE)))
         ELSE CASE WHEN regexp_full_match(r->>'created_at', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z')
                     OR regexp_full_match(r->>'created_at', '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}')
                   THEN try_cast(r->>'created_at' AS TIMESTAMPTZ) END
       END AS created_ts,
       CASE folder WHEN 'twitter' THEN CAST(r->>'retweets' AS BIGINT) END AS retweets,
       CASE folder WHEN 'twitter' THEN CAST(r->>'likes' AS BIGINT) END AS likes,
       CASE folder WHEN 'reddit' THEN CAST(r->>'score' AS BIGINT) END AS score,
       CASE folder WHEN 'reddit' THEN CAST(r->>'comments' AS BIGINT) END AS comments
FROM found
