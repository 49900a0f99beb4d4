-- Per month and term: the artists with a hotness at the month's end, and its mean.
WITH r AS (
  SELECT artist_id, updated_at, source_file, line_no,
         CASE WHEN regexp_full_match(trim(artist_hotness), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(artist_hotness) AS FLOAT)) THEN TRY_CAST(trim(artist_hotness) AS FLOAT) + CAST(0.0 AS FLOAT) END AS hotness
  FROM song_info
),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(updated_at)), date_trunc('month', max(updated_at)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM song_info
),
state AS (
  SELECT month, artist_id, arg_max(hotness, (updated_at, source_file, line_no)) AS hotness
  FROM months JOIN r ON r.updated_at < month + INTERVAL 1 MONTH
  WHERE artist_id <> '' AND hotness IS NOT NULL
  GROUP BY month, artist_id
)
SELECT month, term, count(*) AS n_artists, avg(CAST(hotness AS DOUBLE)) AS mean_hotness
FROM state JOIN (SELECT DISTINCT artist_id, term FROM artist_terms WHERE term <> '') USING (artist_id)
GROUP BY month, term
