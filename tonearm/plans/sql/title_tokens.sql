-- One row per title word occurrence of each delivered line, with its
-- 1-based position among the line's non-empty tokens.
WITH l AS (
  SELECT DISTINCT source_file, line_no, upper(regexp_replace(replace(title, 'ß', 'ss'), '[^\p{L}\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]|[\x{10000}-\x{10FFFF}]', '', 'g')) AS t
  FROM song_info WHERE title IS NOT NULL
), toks AS (
  SELECT source_file, line_no, list_filter(string_split(t, ' '), lambda x: x <> '') AS ws FROM l
), u AS (
  SELECT source_file, line_no, unnest(ws) AS word, unnest(range(1, len(ws) + 1)) AS pos FROM toks
)
SELECT source_file, line_no, CAST(pos AS INTEGER) AS pos, word
FROM u WHERE word NOT IN ('A', 'AND', 'AS', 'AT', 'BUT', 'FOR', 'HE', 'HER', 'I', 'IN', 'IT', 'NOT', 'OF', 'ON', 'OR', 'SHE', 'THAT', 'THE', 'THIS', 'TO', 'WITH', 'YOU')
