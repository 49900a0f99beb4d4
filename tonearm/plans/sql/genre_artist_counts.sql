-- Distinct present artists per non-empty term.
SELECT term, count(DISTINCT artist_id) AS n_artists
FROM artist_terms WHERE artist_id <> '' AND term <> ''
GROUP BY term
