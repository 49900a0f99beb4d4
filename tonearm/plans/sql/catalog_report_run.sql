-- The thirteen catalogue results as one long (query, position, item, value) table.
SELECT 'distinct_songs' AS query, 0 AS position, CAST(NULL AS VARCHAR) AS item, CAST(n_songs AS DOUBLE) AS value
FROM (
SELECT count(DISTINCT track_id) AS n_songs
FROM song_info
WHERE track_id IS NOT NULL AND track_id <> ''
)
UNION ALL
SELECT 'distinct_artists' AS query, 0 AS position, CAST(NULL AS VARCHAR) AS item, CAST(n_artists AS DOUBLE) AS value
FROM (
SELECT count(DISTINCT artist_id) AS n_artists
FROM song_info
WHERE artist_id IS NOT NULL AND artist_id <> ''
)
UNION ALL
SELECT 'distinct_albums' AS query, 0 AS position, CAST(NULL AS VARCHAR) AS item, CAST(n_albums AS DOUBLE) AS value
FROM (
SELECT count(*) AS n_albums
FROM (SELECT DISTINCT artist_id, album FROM song_info
      WHERE artist_id <> '' AND album <> '')
)
UNION ALL
SELECT 'loudest_songs', position, CAST(track_id AS VARCHAR), CAST(loudness AS DOUBLE)
FROM (
WITH pairs AS (
  SELECT DISTINCT track_id, v AS loudness
  FROM (SELECT track_id, CASE WHEN regexp_full_match(trim(loudness), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(loudness) AS FLOAT)) THEN TRY_CAST(trim(loudness) AS FLOAT) + CAST(0.0 AS FLOAT) END AS v FROM song_info)
  WHERE track_id <> '' AND v IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY loudness DESC, track_id) AS INTEGER) AS position, track_id, loudness
FROM pairs
ORDER BY loudness DESC, track_id
LIMIT 5
)
UNION ALL
SELECT 'longest_songs', position, CAST(track_id AS VARCHAR), CAST(duration AS DOUBLE)
FROM (
WITH pairs AS (
  SELECT DISTINCT track_id, v AS duration
  FROM (SELECT track_id, CASE WHEN regexp_full_match(trim(duration), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(duration) AS FLOAT)) THEN TRY_CAST(trim(duration) AS FLOAT) + CAST(0.0 AS FLOAT) END AS v FROM song_info)
  WHERE track_id <> '' AND v IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY duration DESC, track_id) AS INTEGER) AS position, track_id, duration
FROM pairs
ORDER BY duration DESC, track_id
LIMIT 5
)
UNION ALL
SELECT 'fastest_songs', position, CAST(track_id AS VARCHAR), CAST(tempo AS DOUBLE)
FROM (
WITH pairs AS (
  SELECT DISTINCT track_id, v AS tempo
  FROM (SELECT track_id, CASE WHEN regexp_full_match(trim(tempo), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(tempo) AS FLOAT)) THEN TRY_CAST(trim(tempo) AS FLOAT) + CAST(0.0 AS FLOAT) END AS v FROM song_info)
  WHERE track_id <> '' AND v IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY tempo DESC, track_id) AS INTEGER) AS position, track_id, tempo
FROM pairs
ORDER BY tempo DESC, track_id
LIMIT 5
)
UNION ALL
SELECT 'familiar_artists', position, CAST(artist_id AS VARCHAR), CAST(artist_familiarity AS DOUBLE)
FROM (
WITH pairs AS (
  SELECT DISTINCT artist_id, v AS artist_familiarity
  FROM (SELECT artist_id, CASE WHEN regexp_full_match(trim(artist_familiarity), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(artist_familiarity) AS FLOAT)) THEN TRY_CAST(trim(artist_familiarity) AS FLOAT) + CAST(0.0 AS FLOAT) END AS v FROM song_info)
  WHERE artist_id <> '' AND v IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY artist_familiarity DESC, artist_id) AS INTEGER) AS position, artist_id, artist_familiarity
FROM pairs
ORDER BY artist_familiarity DESC, artist_id
LIMIT 5
)
UNION ALL
SELECT 'hottest_songs', position, CAST(track_id AS VARCHAR), CAST(song_hotness AS DOUBLE)
FROM (
WITH pairs AS (
  SELECT DISTINCT track_id, v AS song_hotness
  FROM (SELECT track_id, CASE WHEN regexp_full_match(trim(song_hotness), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(song_hotness) AS FLOAT)) THEN TRY_CAST(trim(song_hotness) AS FLOAT) + CAST(0.0 AS FLOAT) END AS v FROM song_info)
  WHERE track_id <> '' AND v IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY song_hotness DESC, track_id) AS INTEGER) AS position, track_id, song_hotness
FROM pairs
ORDER BY song_hotness DESC, track_id
LIMIT 5
)
UNION ALL
SELECT 'hottest_artists', position, CAST(artist_id AS VARCHAR), CAST(artist_hotness AS DOUBLE)
FROM (
WITH pairs AS (
  SELECT DISTINCT artist_id, v AS artist_hotness
  FROM (SELECT artist_id, CASE WHEN regexp_full_match(trim(artist_hotness), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(artist_hotness) AS FLOAT)) THEN TRY_CAST(trim(artist_hotness) AS FLOAT) + CAST(0.0 AS FLOAT) END AS v FROM song_info)
  WHERE artist_id <> '' AND v IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY artist_hotness DESC, artist_id) AS INTEGER) AS position, artist_id, artist_hotness
FROM pairs
ORDER BY artist_hotness DESC, artist_id
LIMIT 5
)
UNION ALL
SELECT 'popular_keys', position, CAST(key AS VARCHAR), CAST(n_songs AS DOUBLE)
FROM (
WITH counts AS (
  SELECT key, count(*) AS n_songs
  FROM (SELECT key, CASE WHEN regexp_full_match(trim(key_confidence), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(key_confidence) AS FLOAT)) THEN TRY_CAST(trim(key_confidence) AS FLOAT) + CAST(0.0 AS FLOAT) END AS kc FROM song_info)
  WHERE key <> '' AND kc > CAST(0.7 AS FLOAT)
  GROUP BY key
)
SELECT CAST(row_number() OVER (ORDER BY n_songs DESC, key) AS INTEGER) AS position, key, n_songs
FROM counts
ORDER BY n_songs DESC, key
LIMIT 5
)
UNION ALL
SELECT 'prolific_artists', position, CAST(artist_id AS VARCHAR), CAST(n_tracks AS DOUBLE)
FROM (
WITH counts AS (
  SELECT artist_id, count(DISTINCT track_id) AS n_tracks
  FROM song_info
  WHERE artist_id <> '' AND track_id <> ''
  GROUP BY artist_id
)
SELECT CAST(row_number() OVER (ORDER BY n_tracks DESC, artist_id) AS INTEGER) AS position,
       artist_id, n_tracks
FROM counts
ORDER BY n_tracks DESC, artist_id
LIMIT 5
)
UNION ALL
SELECT 'hottest_genres', position, CAST(term AS VARCHAR), CAST(mean_hotness AS DOUBLE)
FROM (
WITH pairs AS (
  SELECT DISTINCT artist_id, h
  FROM (SELECT artist_id, CASE WHEN regexp_full_match(trim(artist_hotness), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(artist_hotness) AS FLOAT)) THEN TRY_CAST(trim(artist_hotness) AS FLOAT) + CAST(0.0 AS FLOAT) END AS h FROM song_info)
  WHERE artist_id <> '' AND h IS NOT NULL
), tags AS (
  SELECT artist_id, term FROM artist_terms WHERE artist_id <> '' AND term <> ''
), means AS (
  SELECT term, round(avg(CAST(h AS DOUBLE)), 6) AS mean_hotness
  FROM tags JOIN pairs USING (artist_id)
  GROUP BY term
)
SELECT CAST(row_number() OVER (ORDER BY mean_hotness DESC, term) AS INTEGER) AS position,
       term, mean_hotness
FROM means
ORDER BY mean_hotness DESC, term
LIMIT 5
)
UNION ALL
SELECT 'common_title_words', position, CAST(word AS VARCHAR), CAST(n_occurrences AS DOUBLE)
FROM (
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
)
