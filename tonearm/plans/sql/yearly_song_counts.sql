-- Distinct present tracks per known release year.
SELECT CAST(year AS INTEGER) AS year, count(DISTINCT track_id) AS n_songs
FROM song_info
WHERE regexp_full_match(year, '[0-9]+') AND TRY_CAST(year AS INTEGER) <> 0 AND track_id <> ''
GROUP BY 1
