-- Distinct (track, tempo) pairs per 10-BPM bucket.
WITH p AS (
  SELECT DISTINCT track_id, v FROM (SELECT track_id, CASE WHEN regexp_full_match(trim(tempo), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(tempo) AS FLOAT)) THEN TRY_CAST(trim(tempo) AS FLOAT) + CAST(0.0 AS FLOAT) END AS v FROM song_info)
  WHERE track_id <> '' AND v IS NOT NULL
)
SELECT CAST(floor(CAST(v AS DOUBLE) / 10) * 10 AS INTEGER) AS bucket, count(*) AS n_tracks
FROM p GROUP BY 1
