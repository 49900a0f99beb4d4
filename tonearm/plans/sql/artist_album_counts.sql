-- Distinct non-empty album names per present artist id.
SELECT artist_id, count(DISTINCT album) AS n_albums
FROM song_info WHERE artist_id <> '' AND album <> ''
GROUP BY artist_id
