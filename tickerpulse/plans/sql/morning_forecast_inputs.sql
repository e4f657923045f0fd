-- uses: quote_bars_with_fetch, daily_returns, tweet_times, lexicon_words
-- Last close, last return and tweet mood known at 09:00 UTC of each trading day.
WITH d AS (
  SELECT symbol, date, daily_return, CAST(date AS TIMESTAMP) + INTERVAL 9 HOUR AS as_of FROM daily_returns),
b AS (
  SELECT upper(trim(symbol)) AS symbol, date, close, file_id, fetched_at FROM quote_bars_with_fetch
  WHERE symbol IS NOT NULL AND date IS NOT NULL AND fetched_at IS NOT NULL),
k AS (
  SELECT d.symbol, d.date, b.date AS bar_date, arg_min(struct_pack(c := b.close), struct_pack(a := -epoch_us(b.fetched_at), f := b.file_id)) AS bar
  FROM d JOIN b ON b.symbol = d.symbol AND b.date < d.date AND b.fetched_at <= d.as_of GROUP BY 1, 2, 3),
o AS (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY bar_date DESC) AS n FROM k),
v AS (
  SELECT a.as_of, t.id, arg_min(struct_pack(text := t.text, lang := t.lang, ts := CAST(t.created_ts AS TIMESTAMP)),
                                struct_pack(a := -epoch_us(t.fetched_at), f := t.file_name)) AS r
  FROM (SELECT DISTINCT as_of FROM d) a JOIN tweet_times t ON t.fetched_at <= a.as_of
  -- Other records of the tweet may be older or lack a time, so only ids are narrowed here.
  WHERE t.id IN (SELECT id FROM tweet_times WHERE created_ts IS NOT NULL) GROUP BY 1, 2),
w AS (
  SELECT as_of, id, r.text AS text, lower(trim(r.lang)) AS lang FROM v
  WHERE r.ts >= as_of - INTERVAL 7 DAY AND r.ts < as_of),
x AS (SELECT DISTINCT text, lang FROM w),
u AS (SELECT text, lang, unnest(regexp_extract_all(lower(nfc_normalize(text)), '[\p{L}\p{N}]+')) AS word FROM x),
s AS (SELECT u.text, u.lang, avg(l.weight) AS sentiment FROM u JOIN lexicon_words l USING (lang, word) GROUP BY 1, 2),
m AS (SELECT as_of, count(*) AS tweets, avg(sentiment) AS mood FROM w LEFT JOIN s USING (text, lang) GROUP BY 1)
SELECT d.symbol, d.date, l.bar_date AS last_date, l.bar.c AS last_close,
       CASE WHEN p.bar.c <> 0 THEN l.bar.c / p.bar.c - 1 END AS last_return,
       coalesce(m.tweets, 0) AS tweets, m.mood AS tweet_sentiment, d.daily_return AS next_return
FROM d JOIN o l ON l.symbol = d.symbol AND l.date = d.date AND l.n = 1
LEFT JOIN o p ON p.symbol = d.symbol AND p.date = d.date AND p.n = 2
LEFT JOIN m ON m.as_of = d.as_of
