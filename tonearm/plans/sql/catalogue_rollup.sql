-- Current tracks by year, key and mode; null marks a column summed over.
WITH t AS (
  SELECT coalesce(CASE WHEN regexp_full_match(year, '[0-9]+') THEN TRY_CAST(year AS INTEGER) END, 0) AS year, coalesce(key, '') AS key, coalesce(mode, '') AS mode,
         CAST(CASE WHEN regexp_full_match(trim(song_hotness), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(song_hotness) AS FLOAT)) THEN TRY_CAST(trim(song_hotness) AS FLOAT) + CAST(0.0 AS FLOAT) END AS DOUBLE) AS hotness
  FROM song_info WHERE track_id <> ''
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY updated_at DESC, source_file DESC, line_no DESC) = 1
)
SELECT year, key, mode, count(*) AS n_tracks, avg(hotness) AS mean_hotness
FROM t GROUP BY CUBE (year, key, mode)
