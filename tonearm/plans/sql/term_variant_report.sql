-- Canonical tags (trimmed, lower-cased) with two or more raw spellings.
WITH c AS (
  SELECT lower(regexp_replace(term, '^[ \t\n\x{0B}\f\r]+|[ \t\n\x{0B}\f\r]+$', '', 'g')) AS canonical, term
  FROM artist_terms WHERE term IS NOT NULL
)
SELECT canonical, count(DISTINCT term) AS n_spellings, count(*) AS n_rows
FROM c WHERE canonical <> ''
GROUP BY canonical
HAVING count(DISTINCT term) >= 2
