-- uses: tweets_latest_version
-- Active and first-time authors per day.
WITH a AS (SELECT DISTINCT author_id, CAST(created_ts AS DATE) AS day FROM tweets_latest_version
           WHERE created_ts IS NOT NULL AND author_id IS NOT NULL),
f AS (SELECT author_id, min(day) AS first_day FROM a GROUP BY author_id)
SELECT a.day, count(*) AS active_authors, count(*) FILTER (WHERE f.first_day = a.day) AS new_authors
FROM a JOIN f USING (author_id) GROUP BY a.day
