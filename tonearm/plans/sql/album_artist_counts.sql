-- Per non-empty album name: distinct present artist ids and track ids.
SELECT album,
       count(DISTINCT CASE WHEN artist_id <> '' THEN artist_id END) AS n_artists,
       count(DISTINCT CASE WHEN track_id <> '' THEN track_id END) AS n_tracks
FROM song_info WHERE album <> ''
GROUP BY album
