-- Data lines of the staged song files split on ';' into the twelve used fields.
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS t
  FROM song_lines WHERE line_no <> 1
), f AS (
  SELECT file_name, line_no, string_split(t, ';') AS x FROM l WHERE t <> ''
)
SELECT file_name, line_no, x[1] AS track_id, x[6] AS duration, x[7] AS loudness, x[8] AS tempo,
       x[9] AS key, x[10] AS key_confidence, x[17] AS artist_id, x[20] AS artist_familiarity,
       x[21] AS artist_hotness, x[23] AS album, x[25] AS title, x[26] AS song_hotness
FROM f
