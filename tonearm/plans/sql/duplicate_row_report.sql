-- Per source file: rows, distinct rows, repeats, and rows of tracks that
-- already occur in an earlier file.
WITH f AS (SELECT track_id, min(source_file) AS first_file FROM song_info
           WHERE track_id <> '' GROUP BY track_id),
d AS (SELECT source_file, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM song_info) GROUP BY source_file),
k AS (SELECT s.source_file, count(*) FILTER (WHERE f.first_file < s.source_file) AS n_known
      FROM song_info s JOIN f USING (track_id) GROUP BY s.source_file)
SELECT s.source_file, count(*) AS n_rows, max(d.n_distinct) AS n_distinct,
       count(*) - max(d.n_distinct) AS n_repeated, coalesce(max(k.n_known), 0) AS n_known_tracks
FROM song_info s JOIN d USING (source_file) LEFT JOIN k USING (source_file)
GROUP BY s.source_file
