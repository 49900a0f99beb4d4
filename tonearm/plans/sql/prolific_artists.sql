-- Five artists with the most distinct tracks, ties by artist id, cut at five.
WITH counts AS (
  SELECT artist_id, count(DISTINCT track_id) AS n_tracks
  FROM song_info
  WHERE artist_id <> '' AND track_id <> ''
  GROUP BY artist_id
)
SELECT CAST(row_number() OVER (ORDER BY n_tracks DESC, artist_id) AS INTEGER) AS position,
       artist_id, n_tracks
FROM counts
ORDER BY n_tracks DESC, artist_id
LIMIT 5
