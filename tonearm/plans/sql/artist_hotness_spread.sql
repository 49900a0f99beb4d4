-- Per artist: distinct valid hotness values and their range.
SELECT artist_id, count(DISTINCT h) AS n_values, min(h) AS min_hotness, max(h) AS max_hotness
FROM (SELECT artist_id, CASE WHEN regexp_full_match(trim(artist_hotness), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(artist_hotness) AS FLOAT)) THEN TRY_CAST(trim(artist_hotness) AS FLOAT) + CAST(0.0 AS FLOAT) END AS h FROM song_info)
WHERE artist_id <> '' AND h IS NOT NULL
GROUP BY artist_id
