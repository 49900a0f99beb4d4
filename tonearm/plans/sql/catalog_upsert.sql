-- The newest version of each present track: greatest updated_at, then
-- greatest source file, then greatest line number.
WITH t AS (
  SELECT track_id, artist_id, album, title, key,
       CASE WHEN regexp_full_match(trim(duration), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(duration) AS FLOAT)) THEN TRY_CAST(trim(duration) AS FLOAT) + CAST(0.0 AS FLOAT) END AS duration,
       CASE WHEN regexp_full_match(trim(loudness), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(loudness) AS FLOAT)) THEN TRY_CAST(trim(loudness) AS FLOAT) + CAST(0.0 AS FLOAT) END AS loudness,
       CASE WHEN regexp_full_match(trim(tempo), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(tempo) AS FLOAT)) THEN TRY_CAST(trim(tempo) AS FLOAT) + CAST(0.0 AS FLOAT) END AS tempo,
       CASE WHEN regexp_full_match(trim(key_confidence), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(key_confidence) AS FLOAT)) THEN TRY_CAST(trim(key_confidence) AS FLOAT) + CAST(0.0 AS FLOAT) END AS key_confidence,
       CASE WHEN regexp_full_match(trim(artist_familiarity), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(artist_familiarity) AS FLOAT)) THEN TRY_CAST(trim(artist_familiarity) AS FLOAT) + CAST(0.0 AS FLOAT) END AS artist_familiarity,
       CASE WHEN regexp_full_match(trim(artist_hotness), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(artist_hotness) AS FLOAT)) THEN TRY_CAST(trim(artist_hotness) AS FLOAT) + CAST(0.0 AS FLOAT) END AS artist_hotness,
       CASE WHEN regexp_full_match(trim(song_hotness), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(song_hotness) AS FLOAT)) THEN TRY_CAST(trim(song_hotness) AS FLOAT) + CAST(0.0 AS FLOAT) END AS song_hotness,
       CASE WHEN regexp_full_match(year, '[0-9]+') THEN TRY_CAST(year AS INTEGER) END AS year,
       source_file, line_no, updated_at AT TIME ZONE 'UTC' AS updated_at,
         row_number() OVER (PARTITION BY track_id ORDER BY updated_at DESC, source_file DESC, line_no DESC) AS rn
  FROM song_info WHERE track_id <> ''
)
SELECT track_id, artist_id, album, title, key, duration, loudness, tempo, key_confidence,
       artist_familiarity, artist_hotness, song_hotness, year, source_file, line_no, updated_at
FROM t WHERE rn = 1
