-- Artists ranked at most 5 by distinct tracks, with ties (rank with gaps).
WITH c AS (
  SELECT artist_id, count(DISTINCT track_id) AS n_tracks
  FROM song_info WHERE artist_id <> '' AND track_id <> ''
  GROUP BY artist_id
), r AS (
  SELECT artist_id, CAST(rank() OVER (ORDER BY n_tracks DESC) AS INTEGER) AS rank, n_tracks FROM c
)
SELECT artist_id, rank, n_tracks FROM r WHERE rank <= 5
