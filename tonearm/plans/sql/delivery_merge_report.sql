-- Per source file: distinct lines, and of the lines with a present track id
-- those that are new, that replace every earlier line of the track (newer
-- updated_at, then source file, then line number) and that are stale.
WITH l AS (
  SELECT DISTINCT ON (source_file, line_no) source_file, line_no, track_id, updated_at
  FROM song_info
), t AS (
  SELECT source_file, line_no, updated_at,
         max((updated_at, source_file, line_no)) OVER (
           PARTITION BY track_id ORDER BY source_file, line_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best
  FROM l WHERE track_id <> ''
), k AS (
  SELECT source_file,
         count(*) FILTER (WHERE best IS NULL) AS n_new,
         count(*) FILTER (WHERE best IS NOT NULL AND (updated_at, source_file, line_no) > best) AS n_replacing,
         count(*) FILTER (WHERE best IS NOT NULL AND (updated_at, source_file, line_no) < best) AS n_stale
  FROM t GROUP BY source_file
)
SELECT l.source_file, count(*) AS n_lines, coalesce(max(k.n_new), 0) AS n_new,
       coalesce(max(k.n_replacing), 0) AS n_replacing, coalesce(max(k.n_stale), 0) AS n_stale,
       count(*) FILTER (WHERE l.track_id IS NULL OR l.track_id = '') AS n_without_track
FROM l LEFT JOIN k USING (source_file)
GROUP BY l.source_file
