-- Each release decade's five most frequent title words.
WITH y AS (
  SELECT CAST(floor(TRY_CAST(year AS INTEGER) / 10) * 10 AS INTEGER) AS decade, upper(regexp_replace(replace(title, 'ß', 'ss'), '[^\p{L}\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]|[\x{10000}-\x{10FFFF}]', '', 'g')) AS t
  FROM song_info
  WHERE regexp_full_match(year, '[0-9]+') AND TRY_CAST(year AS INTEGER) <> 0 AND title IS NOT NULL
), w AS (
  SELECT decade, unnest(string_split(t, ' ')) AS word FROM y
), c AS (
  SELECT decade, word, count(*) AS n_occurrences FROM w
  WHERE word <> '' AND word NOT IN ('A', 'AND', 'AS', 'AT', 'BUT', 'FOR', 'HE', 'HER', 'I', 'IN', 'IT', 'NOT', 'OF', 'ON', 'OR', 'SHE', 'THAT', 'THE', 'THIS', 'TO', 'WITH', 'YOU')
  GROUP BY decade, word
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY decade
                                    ORDER BY n_occurrences DESC, word) AS INTEGER) AS position
  FROM c
)
SELECT decade, position, word, n_occurrences FROM r WHERE position <= 5
