-- Top five distinct (track_id, song_hotness) pairs by song_hotness, ties by ascending track_id.
WITH pairs AS (
  SELECT DISTINCT track_id, v AS song_hotness
  FROM (SELECT track_id, CASE WHEN regexp_full_match(trim(song_hotness), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(song_hotness) AS FLOAT)) THEN TRY_CAST(trim(song_hotness) AS FLOAT) + CAST(0.0 AS FLOAT) END AS v FROM song_info)
  WHERE track_id <> '' AND v IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY song_hotness DESC, track_id) AS INTEGER) AS position, track_id, song_hotness
FROM pairs
ORDER BY song_hotness DESC, track_id
LIMIT 5
