-- Per source file: rows and rows older than the newest event time of all
-- earlier files less one day.
WITH m AS (SELECT source_file, max(updated_at) AS mx FROM song_info GROUP BY source_file),
w AS (SELECT source_file, max(mx) OVER (ORDER BY source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                          - INTERVAL 24 HOURS AS mark FROM m)
SELECT s.source_file, count(*) AS n_rows, count(*) FILTER (WHERE s.updated_at < w.mark) AS n_late
FROM song_info s JOIN w USING (source_file)
GROUP BY s.source_file
