-- Exported documents with typed columns; a value may be plain or wrapped in an object that names its type.
WITH docs AS (SELECT line_id, collection, CAST(doc AS JSON) AS d FROM store_export WHERE json_valid(doc) AND json_type(CASE WHEN json_valid(doc) THEN doc END) = 'OBJECT'),
named AS (
  SELECT line_id, collection, unnest([
    {'name': '_id', 'v': d->'_id'}, {'name': 'id', 'v': d->'id'},
    {'name': 'author', 'v': CASE collection WHEN 'twitter' THEN d->'author_id' ELSE d->'author' END},
    {'name': 'text', 'v': CASE collection WHEN 'twitter' THEN d->'text' ELSE d->'title' END},
    {'name': 'created', 'v': CASE collection WHEN 'twitter' THEN d->'created_at' ELSE d->'created_utc' END},
    {'name': 'retweets', 'v': d->'retweets'}, {'name': 'likes', 'v': d->'likes'}, {'name': 'score', 'v': d->'score'}, {'name': 'comments', 'v': d->'comments'}
  ], recursive := true) FROM docs),
plain AS (
  SELECT line_id, collection, name, json_type(v) AS kind, v->'$."$date"' AS date,
         CASE WHEN json_type(v) IN ('OBJECT', 'ARRAY')
              THEN coalesce(v->>'$."$numberInt"', v->>'$."$numberLong"', v->>'$."$numberDouble"', v->>'$."$oid"') ELSE v->>'$' END AS t
  FROM named),
typed AS (
  SELECT *, CASE WHEN try_cast(t AS DOUBLE) = floor(try_cast(t AS DOUBLE)) THEN CAST(try_cast(t AS DOUBLE) AS BIGINT) END AS n,
         CASE WHEN name <> 'created' THEN NULL WHEN json_type(date) = 'VARCHAR' THEN CAST(date->>'$' AS TIMESTAMPTZ)
              WHEN date IS NOT NULL THEN make_timestamptz(1000 * CAST(date->>'$."$numberLong"' AS BIGINT))
              WHEN kind <> 'VARCHAR' THEN to_timestamp(trunc(try_cast(t AS DOUBLE)))
              WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z')
                OR regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}')
              THEN try_cast(t AS TIMESTAMPTZ) END AS ts
  FROM plain)
SELECT line_id, collection, max(t) FILTER (name = '_id') AS object_id, max(t) FILTER (name = 'id') AS id,
       max(t) FILTER (name = 'author') AS author, max(t) FILTER (name = 'text') AS text, max(CASE WHEN name = 'created' THEN ts END) AS created_ts,
       max(n) FILTER (name = 'retweets' AND collection = 'twitter') AS retweets, max(n) FILTER (name = 'likes' AND collection = 'twitter') AS likes,
       max(n) FILTER (name = 'score' AND collection = 'reddit') AS score, max(n) FILTER (name = 'comments' AND collection = 'reddit') AS comments
FROM typed GROUP BY line_id, collection
