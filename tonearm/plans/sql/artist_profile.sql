-- One profile row per present artist id of the song rows.
WITH s AS (
  SELECT artist_id, track_id, album,
         CASE WHEN regexp_full_match(trim(artist_familiarity), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(artist_familiarity) AS FLOAT)) THEN TRY_CAST(trim(artist_familiarity) AS FLOAT) + CAST(0.0 AS FLOAT) END AS fam, CASE WHEN regexp_full_match(trim(artist_hotness), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(artist_hotness) AS FLOAT)) THEN TRY_CAST(trim(artist_hotness) AS FLOAT) + CAST(0.0 AS FLOAT) END AS hot
  FROM song_info WHERE artist_id <> ''
), t AS (
  SELECT artist_id, count(DISTINCT term) AS n_terms
  FROM artist_terms WHERE artist_id <> '' AND term <> ''
  GROUP BY artist_id
)
SELECT s.artist_id,
       count(DISTINCT CASE WHEN track_id <> '' THEN track_id END) AS n_tracks,
       count(DISTINCT CASE WHEN album <> '' THEN album END) AS n_albums,
       max(fam) AS max_familiarity, max(hot) AS max_hotness,
       coalesce(max(t.n_terms), 0) AS n_terms
FROM s LEFT JOIN t USING (artist_id)
GROUP BY s.artist_id
