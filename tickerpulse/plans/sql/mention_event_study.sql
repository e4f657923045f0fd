-- uses: symbol_mentions, daily_returns
-- Returns above SPY's from five rows before to five after a day with twice the usual mentions.
WITH m AS (
  SELECT symbol, CAST(timezone('America/New_York', created_ts) AS DATE) AS date, count(*) AS n
  FROM symbol_mentions GROUP BY 1, 2),
r AS (
  SELECT r.symbol, r.date, r.daily_return - i.daily_return AS abnormal, coalesce(m.n, 0) AS n,
         row_number() OVER (PARTITION BY r.symbol ORDER BY r.date) AS pos
  FROM daily_returns r LEFT JOIN daily_returns i ON i.symbol = 'SPY' AND i.date = r.date
  LEFT JOIN m ON m.symbol = r.symbol AND m.date = r.date WHERE r.symbol <> 'SPY'),
e AS (
  SELECT a.symbol, a.pos FROM r a JOIN r b ON b.symbol = a.symbol AND b.pos BETWEEN a.pos - 20 AND a.pos - 1
  GROUP BY a.symbol, a.pos, a.n HAVING count(*) = 20 AND a.n > 2 * avg(b.n)),
k AS (SELECT unnest(range(-5, 6)) AS k),
o AS (
  SELECT k.k, count(r.abnormal) AS events, avg(r.abnormal) AS mean_return,
         stddev_samp(r.abnormal) / sqrt(count(r.abnormal)) AS std_error
  FROM k LEFT JOIN e ON true LEFT JOIN r ON r.symbol = e.symbol AND r.pos = e.pos + k.k GROUP BY 1)
SELECT CAST(k AS INTEGER) AS "offset", events, mean_return, std_error, sum(mean_return) OVER (ORDER BY k) AS cumulative_return
FROM o
