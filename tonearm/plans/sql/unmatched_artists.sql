-- Present artist ids found in exactly one of the song rows and the tag rows.
WITH s AS (SELECT DISTINCT artist_id FROM song_info WHERE artist_id <> ''),
     t AS (SELECT DISTINCT artist_id FROM artist_terms WHERE artist_id <> '')
SELECT artist_id, 'songs_only' AS side FROM s WHERE artist_id NOT IN (SELECT artist_id FROM t)
UNION ALL
SELECT artist_id, 'terms_only' AS side FROM t WHERE artist_id NOT IN (SELECT artist_id FROM s)
