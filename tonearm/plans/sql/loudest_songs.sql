-- Top five distinct (track_id, loudness) pairs by loudness, ties by ascending track_id.
WITH pairs AS (
  SELECT DISTINCT track_id, v AS loudness
  FROM (SELECT track_id, CASE WHEN regexp_full_match(trim(loudness), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(loudness) AS FLOAT)) THEN TRY_CAST(trim(loudness) AS FLOAT) + CAST(0.0 AS FLOAT) END AS v FROM song_info)
  WHERE track_id <> '' AND v IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY loudness DESC, track_id) AS INTEGER) AS position, track_id, loudness
FROM pairs
ORDER BY loudness DESC, track_id
LIMIT 5
