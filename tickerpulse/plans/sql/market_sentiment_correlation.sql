-- uses: daily_returns, spy_calendar, tweets_latest_version, tweet_lexicon_sentiment
-- Pearson correlation of returns with mean tweet sentiment 0..3 trading days earlier.
WITH t AS (
  SELECT CAST(timezone('America/New_York', v.created_ts) AS DATE) AS local_date, s.sentiment
  FROM tweets_latest_version v JOIN tweet_lexicon_sentiment s USING (id)
  WHERE s.sentiment IS NOT NULL AND v.created_ts IS NOT NULL),
ta AS (SELECT (SELECT min(date) FROM spy_calendar c WHERE c.date >= t.local_date) AS tdate, sentiment FROM t),
s AS (SELECT c.pos, avg(sentiment) AS s FROM ta JOIN spy_calendar c ON c.date = ta.tdate GROUP BY c.pos),
r AS (SELECT d.symbol, d.daily_return, c.pos FROM daily_returns d JOIN spy_calendar c USING (date) WHERE d.daily_return IS NOT NULL),
lags AS (SELECT unnest([0, 1, 2, 3]) AS lag),
syms AS (SELECT DISTINCT symbol FROM daily_returns),
pairs AS (SELECT r.symbol, l.lag, r.daily_return AS x, s.s AS y FROM r CROSS JOIN lags l JOIN s ON s.pos = r.pos - l.lag)
SELECT syms.symbol, lags.lag::INTEGER AS lag, count(p.x) AS n,
       CASE WHEN count(p.x) >= 3 AND var_samp(p.x) > 0 AND var_samp(p.y) > 0 THEN corr(p.x, p.y) END AS correlation
FROM syms CROSS JOIN lags LEFT JOIN pairs p ON p.symbol = syms.symbol AND p.lag = lags.lag
GROUP BY 1, 2
