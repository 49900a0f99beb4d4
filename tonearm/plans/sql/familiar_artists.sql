-- Top five distinct (artist_id, artist_familiarity) pairs by artist_familiarity, ties by ascending artist_id.
WITH pairs AS (
  SELECT DISTINCT artist_id, v AS artist_familiarity
  FROM (SELECT artist_id, CASE WHEN regexp_full_match(trim(artist_familiarity), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(artist_familiarity) AS FLOAT)) THEN TRY_CAST(trim(artist_familiarity) AS FLOAT) + CAST(0.0 AS FLOAT) END AS v FROM song_info)
  WHERE artist_id <> '' AND v IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY artist_familiarity DESC, artist_id) AS INTEGER) AS position, artist_id, artist_familiarity
FROM pairs
ORDER BY artist_familiarity DESC, artist_id
LIMIT 5
