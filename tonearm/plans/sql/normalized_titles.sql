-- Each delivered line's title reduced to upper-case letters and whitespace.
SELECT DISTINCT source_file, line_no, track_id, upper(regexp_replace(replace(title, 'ß', 'ss'), '[^\p{L}\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]|[\x{10000}-\x{10FFFF}]', '', 'g')) AS normalized
FROM song_info WHERE title IS NOT NULL
