-- Majority label per hand-labelled tweet.
WITH l AS (SELECT tweet_id, lower(trim(label)) AS label FROM tweet_labels),
c AS (
  SELECT tweet_id,
         count(*) FILTER (WHERE label IN ('positive', 'negative', 'neutral')) AS n_labels,
         count(*) FILTER (WHERE label = 'positive') AS pos,
         count(*) FILTER (WHERE label = 'negative') AS neg,
         count(*) FILTER (WHERE label = 'neutral') AS neu
  FROM l GROUP BY tweet_id)
SELECT tweet_id, n_labels,
  CASE WHEN n_labels = 0 THEN NULL
       WHEN pos > neg AND pos > neu THEN 'positive'
       WHEN neg > pos AND neg > neu THEN 'negative'
       WHEN neu > pos AND neu > neg THEN 'neutral' END AS label,
  CASE WHEN n_labels > 0 THEN greatest(pos, neg, neu) / n_labels END AS agreement
FROM c
