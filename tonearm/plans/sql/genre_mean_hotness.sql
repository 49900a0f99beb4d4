-- Per term: rows of the join of tag rows with distinct hotness pairs, and
-- the mean hotness over them rounded to 6 decimals.
WITH pairs AS (
  SELECT DISTINCT artist_id, h
  FROM (SELECT artist_id, CASE WHEN regexp_full_match(trim(artist_hotness), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(artist_hotness) AS FLOAT)) THEN TRY_CAST(trim(artist_hotness) AS FLOAT) + CAST(0.0 AS FLOAT) END AS h FROM song_info)
  WHERE artist_id <> '' AND h IS NOT NULL
), tags AS (
  SELECT artist_id, term FROM artist_terms WHERE artist_id <> '' AND term <> ''
)
SELECT term, count(*) AS n_rows, round(avg(CAST(h AS DOUBLE)), 6) AS mean_hotness
FROM tags JOIN pairs USING (artist_id)
GROUP BY term
