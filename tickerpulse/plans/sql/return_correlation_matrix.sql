-- uses: daily_returns
-- Pairwise Pearson correlation of returns over common dates (30 at least).
WITH r AS (SELECT symbol, date, daily_return AS x FROM daily_returns WHERE daily_return IS NOT NULL)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n,
       CASE WHEN var_samp(a.x) > 0 AND var_samp(b.x) > 0 THEN corr(a.x, b.x) END AS correlation
FROM r a JOIN r b ON a.date = b.date AND a.symbol < b.symbol
GROUP BY 1, 2 HAVING count(*) >= 30
