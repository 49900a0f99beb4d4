-- Each term's three most frequent title words over its artists' song rows.
WITH h AS (SELECT DISTINCT artist_id, term FROM artist_terms WHERE artist_id <> '' AND term <> ''),
norm AS (
  SELECT artist_id, upper(regexp_replace(replace(title, 'ß', 'ss'), '[^\p{L}\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]|[\x{10000}-\x{10FFFF}]', '', 'g')) AS t
  FROM song_info WHERE title IS NOT NULL AND artist_id <> ''
), words AS (
  SELECT artist_id, unnest(string_split(t, ' ')) AS word FROM norm
), c AS (
  SELECT term, word, count(*) AS n_occurrences
  FROM words JOIN h USING (artist_id)
  WHERE word <> '' AND word NOT IN ('A', 'AND', 'AS', 'AT', 'BUT', 'FOR', 'HE', 'HER', 'I', 'IN', 'IT', 'NOT', 'OF', 'ON', 'OR', 'SHE', 'THAT', 'THE', 'THIS', 'TO', 'WITH', 'YOU')
  GROUP BY term, word
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY term
                                    ORDER BY n_occurrences DESC, word) AS INTEGER) AS position
  FROM c
)
SELECT term, position, word, n_occurrences FROM r WHERE position <= 3
