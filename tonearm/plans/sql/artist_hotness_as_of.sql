-- Each delivered line with its artist's newest hotness reading from before it.
WITH l AS (
  SELECT DISTINCT source_file, line_no, track_id, artist_id, updated_at,
         CASE WHEN regexp_full_match(trim(artist_hotness), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(artist_hotness) AS FLOAT)) THEN TRY_CAST(trim(artist_hotness) AS FLOAT) + CAST(0.0 AS FLOAT) END AS hotness
  FROM song_info
),
r AS (SELECT artist_id, updated_at, arg_max(hotness, (source_file, line_no)) AS hotness
      FROM l WHERE artist_id <> '' AND hotness IS NOT NULL GROUP BY artist_id, updated_at)
SELECT l.source_file, l.line_no, l.track_id, l.artist_id, l.updated_at AT TIME ZONE 'UTC' AS updated_at,
       r.hotness AS known_hotness, r.updated_at AT TIME ZONE 'UTC' AS known_at
FROM l ASOF LEFT JOIN r ON l.artist_id = r.artist_id AND l.updated_at > r.updated_at
