-- Number of distinct present track ids.
SELECT count(DISTINCT track_id) AS n_songs
FROM song_info
WHERE track_id IS NOT NULL AND track_id <> ''
