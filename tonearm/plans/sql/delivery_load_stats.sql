-- Per source file: rows, distinct present tracks and the event-time range.
SELECT source_file, count(*) AS n_rows,
       count(DISTINCT CASE WHEN track_id <> '' THEN track_id END) AS n_tracks,
       min(updated_at) AT TIME ZONE 'UTC' AS first_update,
       max(updated_at) AT TIME ZONE 'UTC' AS last_update
FROM song_info GROUP BY source_file
