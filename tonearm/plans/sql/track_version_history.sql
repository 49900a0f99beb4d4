-- Every distinct delivered line of a present track, numbered in (updated_at,
-- source_file, line_no) order, with the title and measures that differ from
-- the previous version (missing values equal; none for the first version).
WITH l AS (
  SELECT DISTINCT ON (source_file, line_no) track_id, source_file, line_no, updated_at, title,
         CASE WHEN regexp_full_match(trim(duration), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(duration) AS FLOAT)) THEN TRY_CAST(trim(duration) AS FLOAT) + CAST(0.0 AS FLOAT) END AS duration, CASE WHEN regexp_full_match(trim(loudness), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(loudness) AS FLOAT)) THEN TRY_CAST(trim(loudness) AS FLOAT) + CAST(0.0 AS FLOAT) END AS loudness, CASE WHEN regexp_full_match(trim(tempo), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(tempo) AS FLOAT)) THEN TRY_CAST(trim(tempo) AS FLOAT) + CAST(0.0 AS FLOAT) END AS tempo,
         CASE WHEN regexp_full_match(trim(song_hotness), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(song_hotness) AS FLOAT)) THEN TRY_CAST(trim(song_hotness) AS FLOAT) + CAST(0.0 AS FLOAT) END AS song_hotness, CASE WHEN regexp_full_match(trim(artist_hotness), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(artist_hotness) AS FLOAT)) THEN TRY_CAST(trim(artist_hotness) AS FLOAT) + CAST(0.0 AS FLOAT) END AS artist_hotness
  FROM song_info WHERE track_id <> ''
)
SELECT track_id, CAST(row_number() OVER w AS INTEGER) AS version, source_file, line_no,
       updated_at AT TIME ZONE 'UTC' AS updated_at,
       list_filter([CASE WHEN lag(title) OVER w IS DISTINCT FROM title AND row_number() OVER w > 1 THEN 'title' END, CASE WHEN lag(duration) OVER w IS DISTINCT FROM duration AND row_number() OVER w > 1 THEN 'duration' END, CASE WHEN lag(loudness) OVER w IS DISTINCT FROM loudness AND row_number() OVER w > 1 THEN 'loudness' END, CASE WHEN lag(tempo) OVER w IS DISTINCT FROM tempo AND row_number() OVER w > 1 THEN 'tempo' END, CASE WHEN lag(song_hotness) OVER w IS DISTINCT FROM song_hotness AND row_number() OVER w > 1 THEN 'song_hotness' END, CASE WHEN lag(artist_hotness) OVER w IS DISTINCT FROM artist_hotness AND row_number() OVER w > 1 THEN 'artist_hotness' END], lambda x: x IS NOT NULL) AS changed
FROM l
WINDOW w AS (PARTITION BY track_id ORDER BY updated_at, source_file, line_no)
