-- Every raw tweet record, once per arrival of its file.
SELECT id, text, author_id, created_at, public_metrics, lang, is_retweet, file_name FROM raw_tweets
