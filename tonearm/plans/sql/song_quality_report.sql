-- Per column: rows, null, empty, invalid (measures only) and usable cells.
WITH c AS (
  SELECT 'track_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE track_id IS NULL) AS n_null, count(*) FILTER (WHERE track_id = '') AS n_empty, CAST(0 AS BIGINT) AS n_invalid FROM song_info UNION ALL
  SELECT 'artist_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE artist_id IS NULL) AS n_null, count(*) FILTER (WHERE artist_id = '') AS n_empty, CAST(0 AS BIGINT) AS n_invalid FROM song_info UNION ALL
  SELECT 'album' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE album IS NULL) AS n_null, count(*) FILTER (WHERE album = '') AS n_empty, CAST(0 AS BIGINT) AS n_invalid FROM song_info UNION ALL
  SELECT 'title' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE title IS NULL) AS n_null, count(*) FILTER (WHERE title = '') AS n_empty, CAST(0 AS BIGINT) AS n_invalid FROM song_info UNION ALL
  SELECT 'key' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE key IS NULL) AS n_null, count(*) FILTER (WHERE key = '') AS n_empty, CAST(0 AS BIGINT) AS n_invalid FROM song_info UNION ALL
  SELECT 'duration', count(*), count(*) FILTER (WHERE duration IS NULL), count(*) FILTER (WHERE duration = ''), count(*) FILTER (WHERE duration <> '' AND (CASE WHEN regexp_full_match(trim(duration), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(duration) AS FLOAT)) THEN TRY_CAST(trim(duration) AS FLOAT) + CAST(0.0 AS FLOAT) END) IS NULL) FROM song_info UNION ALL
  SELECT 'loudness', count(*), count(*) FILTER (WHERE loudness IS NULL), count(*) FILTER (WHERE loudness = ''), count(*) FILTER (WHERE loudness <> '' AND (CASE WHEN regexp_full_match(trim(loudness), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(loudness) AS FLOAT)) THEN TRY_CAST(trim(loudness) AS FLOAT) + CAST(0.0 AS FLOAT) END) IS NULL) FROM song_info UNION ALL
  SELECT 'tempo', count(*), count(*) FILTER (WHERE tempo IS NULL), count(*) FILTER (WHERE tempo = ''), count(*) FILTER (WHERE tempo <> '' AND (CASE WHEN regexp_full_match(trim(tempo), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(tempo) AS FLOAT)) THEN TRY_CAST(trim(tempo) AS FLOAT) + CAST(0.0 AS FLOAT) END) IS NULL) FROM song_info UNION ALL
  SELECT 'key_confidence', count(*), count(*) FILTER (WHERE key_confidence IS NULL), count(*) FILTER (WHERE key_confidence = ''), count(*) FILTER (WHERE key_confidence <> '' AND (CASE WHEN regexp_full_match(trim(key_confidence), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(key_confidence) AS FLOAT)) THEN TRY_CAST(trim(key_confidence) AS FLOAT) + CAST(0.0 AS FLOAT) END) IS NULL) FROM song_info UNION ALL
  SELECT 'artist_familiarity', count(*), count(*) FILTER (WHERE artist_familiarity IS NULL), count(*) FILTER (WHERE artist_familiarity = ''), count(*) FILTER (WHERE artist_familiarity <> '' AND (CASE WHEN regexp_full_match(trim(artist_familiarity), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(artist_familiarity) AS FLOAT)) THEN TRY_CAST(trim(artist_familiarity) AS FLOAT) + CAST(0.0 AS FLOAT) END) IS NULL) FROM song_info UNION ALL
  SELECT 'artist_hotness', count(*), count(*) FILTER (WHERE artist_hotness IS NULL), count(*) FILTER (WHERE artist_hotness = ''), count(*) FILTER (WHERE artist_hotness <> '' AND (CASE WHEN regexp_full_match(trim(artist_hotness), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(artist_hotness) AS FLOAT)) THEN TRY_CAST(trim(artist_hotness) AS FLOAT) + CAST(0.0 AS FLOAT) END) IS NULL) FROM song_info UNION ALL
  SELECT 'song_hotness', count(*), count(*) FILTER (WHERE song_hotness IS NULL), count(*) FILTER (WHERE song_hotness = ''), count(*) FILTER (WHERE song_hotness <> '' AND (CASE WHEN regexp_full_match(trim(song_hotness), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(song_hotness) AS FLOAT)) THEN TRY_CAST(trim(song_hotness) AS FLOAT) + CAST(0.0 AS FLOAT) END) IS NULL) FROM song_info
)
SELECT column_name, n_rows, n_null, n_empty, n_invalid, n_rows - n_null - n_empty - n_invalid AS n_ok
FROM c
