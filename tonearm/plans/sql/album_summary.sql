-- Per (artist id, album): distinct present tracks and top valid song hotness.
SELECT artist_id, album,
       count(DISTINCT CASE WHEN track_id <> '' THEN track_id END) AS n_tracks,
       max(CASE WHEN regexp_full_match(trim(song_hotness), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(song_hotness) AS FLOAT)) THEN TRY_CAST(trim(song_hotness) AS FLOAT) + CAST(0.0 AS FLOAT) END) AS max_song_hotness
FROM song_info WHERE artist_id <> '' AND album <> ''
GROUP BY artist_id, album
