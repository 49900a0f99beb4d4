-- Per key text: distinct (track, key, loudness) triples and their mean loudness.
WITH p AS (
  SELECT DISTINCT track_id, key, v FROM (SELECT track_id, key, CASE WHEN regexp_full_match(trim(loudness), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(loudness) AS FLOAT)) THEN TRY_CAST(trim(loudness) AS FLOAT) + CAST(0.0 AS FLOAT) END AS v FROM song_info)
  WHERE track_id <> '' AND key <> '' AND v IS NOT NULL
)
SELECT key, count(*) AS n_tracks, avg(CAST(v AS DOUBLE)) AS mean_loudness
FROM p GROUP BY key
