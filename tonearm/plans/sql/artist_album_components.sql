-- Components of artists linked through shared non-empty album texts: every
-- artist reachable through album links, then the smallest reachable id as
-- component_id and the number of members as component_size.
WITH RECURSIVE links AS (
  SELECT DISTINCT artist_id, album FROM song_info WHERE artist_id <> '' AND album <> ''
), edges AS (
  SELECT DISTINCT a.artist_id AS src, b.artist_id AS dst
  FROM links a JOIN links b USING (album)
), reach(node, other) AS (
  SELECT DISTINCT artist_id, artist_id FROM song_info WHERE artist_id <> ''
  UNION
  SELECT r.node, e.dst FROM reach r JOIN edges e ON e.src = r.other
), comp AS (
  SELECT node, min(other) AS component_id FROM reach GROUP BY node
)
SELECT node AS artist_id, component_id,
       count(*) OVER (PARTITION BY component_id) AS component_size
FROM comp
