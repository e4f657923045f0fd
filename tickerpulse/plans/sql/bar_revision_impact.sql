-- uses: bar_revision_history
-- Share of revised daily bars per symbol and the mean relative change of close and volume.
WITH d AS (
  SELECT symbol, date, count(*) AS versions,
         arg_min_null(close, valid_from) AS c0, arg_max_null(close, valid_from) AS c1,
         arg_min_null(volume, valid_from) AS v0, arg_max_null(volume, valid_from) AS v1
  FROM bar_revision_history GROUP BY 1, 2)
SELECT symbol, count(*) AS dates, count(*) FILTER (WHERE versions > 1) AS revised_dates,
       (count(*) FILTER (WHERE versions > 1)) / count(*) AS revision_share,
       avg(CASE WHEN versions > 1 AND c0 <> 0 THEN abs(c1 / c0 - 1) END) AS mean_close_change,
       avg(CASE WHEN versions > 1 AND v0 <> 0 THEN abs(v1::DOUBLE / v0 - 1) END) AS mean_volume_change
FROM d GROUP BY symbol
