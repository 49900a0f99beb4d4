-- Usable tag rows (present artist id, non-empty term) with frequency and weight as doubles.
SELECT artist_id, term, CASE WHEN regexp_full_match(trim(term_freq), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(term_freq) AS DOUBLE)) THEN TRY_CAST(trim(term_freq) AS DOUBLE) + CAST(0.0 AS DOUBLE) END AS term_freq, CASE WHEN regexp_full_match(trim(term_weight), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(term_weight) AS DOUBLE)) THEN TRY_CAST(trim(term_weight) AS DOUBLE) + CAST(0.0 AS DOUBLE) END AS term_weight
FROM artist_terms WHERE artist_id <> '' AND term <> ''
