-- Number of distinct present artist ids.
SELECT count(DISTINCT artist_id) AS n_artists
FROM song_info
WHERE artist_id IS NOT NULL AND artist_id <> ''
