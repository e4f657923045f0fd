-- Fields of the exported documents by collection, path and type, with the number of documents that have them.
WITH docs AS (SELECT line_id, collection, CAST(doc AS JSON) AS d FROM store_export WHERE json_valid(doc) AND json_type(CASE WHEN json_valid(doc) THEN doc END) = 'OBJECT'),
nodes AS (
  SELECT line_id, collection, replace(regexp_replace(substr(fullkey, 3), '\[[0-9]+\]', '[]', 'g'), '"', '') AS path, node.type AS kind, node.value AS v
  FROM docs, json_tree(d) AS node WHERE fullkey <> '$' AND fullkey NOT SIMILAR TO '.*\$(numberInt|numberLong|numberDouble|date|oid).*')
SELECT collection, path,
       CASE WHEN kind = 'OBJECT' AND json_keys(v) IN (['$numberInt'], ['$numberLong'], ['$numberDouble']) THEN 'number'
            WHEN kind = 'OBJECT' AND json_keys(v) = ['$date'] THEN 'date' WHEN kind = 'OBJECT' AND json_keys(v) = ['$oid'] THEN 'id'
            WHEN kind = 'OBJECT' THEN 'object' WHEN kind = 'ARRAY' THEN 'list' WHEN kind = 'VARCHAR' THEN 'text'
            WHEN kind = 'BOOLEAN' THEN 'boolean' WHEN kind = 'NULL' THEN 'null' ELSE 'number' END AS type,
       count(DISTINCT line_id) AS documents
FROM nodes GROUP BY ALL
