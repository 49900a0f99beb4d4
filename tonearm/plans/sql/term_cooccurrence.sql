-- Pairs of terms (term_a < term_b) held by the same present artists.
WITH h AS (SELECT DISTINCT artist_id, term FROM artist_terms WHERE artist_id <> '' AND term <> '')
SELECT a.term AS term_a, b.term AS term_b, count(*) AS n_artists
FROM h a JOIN h b ON a.artist_id = b.artist_id AND a.term < b.term
GROUP BY a.term, b.term
