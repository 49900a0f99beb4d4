-- Number of distinct (artist id, album) pairs with both non-empty.
SELECT count(*) AS n_albums
FROM (SELECT DISTINCT artist_id, album FROM song_info
      WHERE artist_id <> '' AND album <> '')
