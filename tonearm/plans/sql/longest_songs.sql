-- Top five distinct (track_id, duration) pairs by duration, ties by ascending track_id.
WITH pairs AS (
  SELECT DISTINCT track_id, v AS duration
  FROM (SELECT track_id, CASE WHEN regexp_full_match(trim(duration), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(duration) AS FLOAT)) THEN TRY_CAST(trim(duration) AS FLOAT) + CAST(0.0 AS FLOAT) END AS v FROM song_info)
  WHERE track_id <> '' AND v IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY duration DESC, track_id) AS INTEGER) AS position, track_id, duration
FROM pairs
ORDER BY duration DESC, track_id
LIMIT 5
