-- Data lines of the staged tag files split on each file's own delimiter.
WITH h AS (
  SELECT file_name, line AS header, regexp_extract(line, '[,;]', 0) AS sep
  FROM term_lines WHERE line_no = 1
), b AS (
  SELECT l.file_name, l.line_no, string_split(l.line, CASE WHEN h.sep = ';' THEN ';' ELSE ',' END) AS x
  FROM term_lines l LEFT JOIN h USING (file_name)
  WHERE l.line_no <> 1 AND l.line <> '' AND (h.header IS NULL OR l.line <> h.header)
)
SELECT file_name, line_no, x[1] AS artist_id, x[2] AS term FROM b
