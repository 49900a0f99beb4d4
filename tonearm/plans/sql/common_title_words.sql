-- Five most frequent title words outside the stop list, ties by word.
WITH norm AS (
  SELECT upper(regexp_replace(replace(title, 'ß', 'ss'), '[^\p{L}\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]|[\x{10000}-\x{10FFFF}]', '', 'g')) AS t
  FROM song_info
  WHERE title IS NOT NULL
), words AS (
  SELECT unnest(string_split(t, ' ')) AS word FROM norm
), counts AS (
  SELECT word, count(*) AS n_occurrences
  FROM words
  WHERE word <> '' AND word NOT IN ('A', 'AND', 'AS', 'AT', 'BUT', 'FOR', 'HE', 'HER', 'I', 'IN', 'IT', 'NOT', 'OF', 'ON', 'OR', 'SHE', 'THAT', 'THE', 'THIS', 'TO', 'WITH', 'YOU')
  GROUP BY word
)
SELECT CAST(row_number() OVER (ORDER BY n_occurrences DESC, word) AS INTEGER) AS position,
       word, n_occurrences
FROM counts
ORDER BY n_occurrences DESC, word
LIMIT 5
