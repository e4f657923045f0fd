-- uses: tweets_latest_version, lexicon_words
-- Mean lexicon weight of each current tweet's words in its own language.
WITH t AS (
  SELECT id, lower(trim(lang)) AS lang, created_ts,
         regexp_extract_all(lower(nfc_normalize(text)), '[\p{L}\p{N}]+') AS toks
  FROM tweets_latest_version),
u AS (SELECT id, lang, unnest(toks) AS word FROM t),
m AS (SELECT u.id, l.weight FROM u JOIN lexicon_words l ON u.lang = l.lang AND u.word = l.word)
SELECT t.id, t.lang, count(m.weight) AS matched, avg(m.weight) AS sentiment
FROM t LEFT JOIN m USING (id) GROUP BY t.id, t.lang
