-- uses: posts_latest_version, lexicon_words
-- Mean lexicon weight of each current post's title and body words, any language.
WITH w AS (SELECT word, avg(weight) AS weight FROM lexicon_words GROUP BY word),
t AS (
  SELECT id, regexp_extract_all(lower(nfc_normalize(coalesce(title, '') || ' ' || coalesce(selftext, ''))), '[\p{L}\p{N}]+') AS toks
  FROM posts_latest_version),
u AS (SELECT id, unnest(toks) AS word FROM t),
m AS (SELECT u.id, w.weight FROM u JOIN w USING (word))
SELECT t.id, count(m.weight) AS matched, avg(m.weight) AS sentiment
FROM t LEFT JOIN m USING (id) GROUP BY t.id
