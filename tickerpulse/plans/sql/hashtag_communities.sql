-- uses: tweet_tags, hashtag_cooccurrence
-- Connected components of the tag graph (pairs in five or more tweets), labelled by their least tag.
WITH RECURSIVE nodes AS (SELECT DISTINCT unnest(tags) AS tag FROM tweet_tags),
e AS (
  SELECT tag_a AS s, tag_b AS d FROM hashtag_cooccurrence WHERE tweets >= 5
  UNION SELECT tag_b, tag_a FROM hashtag_cooccurrence WHERE tweets >= 5),
reach(tag, r) AS (
  SELECT tag, tag FROM nodes
  UNION SELECT reach.tag, e.d FROM reach JOIN e ON e.s = reach.r),
comp AS (SELECT tag, min(r) AS community FROM reach GROUP BY tag)
SELECT tag AS hashtag, community, count(*) OVER (PARTITION BY community) AS size FROM comp
