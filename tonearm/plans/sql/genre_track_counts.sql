-- Distinct tracks of the artists holding each term.
WITH h AS (SELECT DISTINCT artist_id, term FROM artist_terms WHERE artist_id <> '' AND term <> ''),
     s AS (SELECT DISTINCT artist_id, track_id FROM song_info WHERE artist_id <> '' AND track_id <> '')
SELECT term, count(DISTINCT track_id) AS n_tracks
FROM h JOIN s USING (artist_id)
GROUP BY term
