-- uses: tweet_times
-- Raw tweet rows with their first failing check.
SELECT * FROM (
  SELECT id, file_name,
         CASE WHEN text IS NULL OR trim(text, E' \t\n\r') = '' THEN 'no_text'
              WHEN created_ts IS NULL THEN 'bad_time'
              WHEN public_metrics IS NULL OR retweets IS NULL OR likes IS NULL THEN 'no_metrics'
              WHEN lang IS NULL OR trim(lang, E' \t\n\r') = '' THEN 'no_lang' END AS reason
  FROM tweet_times) WHERE reason IS NOT NULL
