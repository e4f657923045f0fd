-- Lexicon entries normalized (trimmed, lower-cased, NFC), duplicates averaged.
SELECT lower(trim(lang)) AS lang, nfc_normalize(lower(trim(word))) AS word, avg(weight) AS weight
FROM sentiment_lexicon GROUP BY 1, 2
