-- uses: bars_latest_version
-- Current bars with missing or inconsistent values.
WITH c AS (
  SELECT symbol, date, list_filter([
    CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL THEN 'null_value' END,
    CASE WHEN coalesce(high < low, false) THEN 'high_below_low' END,
    CASE WHEN coalesce(open < low OR open > high, false) THEN 'open_outside' END,
    CASE WHEN coalesce(close < low OR close > high, false) THEN 'close_outside' END,
    CASE WHEN coalesce(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR volume < 0, false) THEN 'non_positive' END
  ], lambda x: x IS NOT NULL) AS issues
  FROM bars_latest_version)
SELECT * FROM c WHERE len(issues) > 0
