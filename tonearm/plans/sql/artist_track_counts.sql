-- Distinct present track ids per present artist id.
SELECT artist_id, count(DISTINCT track_id) AS n_tracks
FROM song_info
WHERE artist_id <> '' AND track_id <> ''
GROUP BY artist_id
