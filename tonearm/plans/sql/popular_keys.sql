-- Five keys with the most rows of key confidence above 0.7, ties by key text.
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
