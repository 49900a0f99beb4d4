-- Distinct present tracks per (key, mode) with mode '0' or '1'.
SELECT key, mode, count(DISTINCT track_id) AS n_tracks
FROM song_info WHERE track_id <> '' AND key <> '' AND mode IN ('0', '1')
GROUP BY key, mode
