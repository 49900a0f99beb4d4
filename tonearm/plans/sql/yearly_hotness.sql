-- Per known release year: distinct (track, valid song hotness) pairs and their mean.
WITH p AS (
  SELECT DISTINCT CAST(year AS INTEGER) AS year, track_id, h
  FROM (SELECT year, track_id, CASE WHEN regexp_full_match(trim(song_hotness), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(song_hotness) AS FLOAT)) THEN TRY_CAST(trim(song_hotness) AS FLOAT) + CAST(0.0 AS FLOAT) END AS h FROM song_info)
  WHERE regexp_full_match(year, '[0-9]+') AND TRY_CAST(year AS INTEGER) <> 0
    AND track_id <> '' AND h IS NOT NULL
)
SELECT year, count(*) AS n_tracks, avg(CAST(h AS DOUBLE)) AS mean_song_hotness
FROM p GROUP BY year
