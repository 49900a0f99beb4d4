-- Each term's five hottest distinct (track, song hotness) pairs over its artists.
WITH h AS (SELECT DISTINCT artist_id, term FROM artist_terms WHERE artist_id <> '' AND term <> ''),
s AS (
  SELECT DISTINCT artist_id, track_id, v AS song_hotness
  FROM (SELECT artist_id, track_id, CASE WHEN regexp_full_match(trim(song_hotness), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(song_hotness) AS FLOAT)) THEN TRY_CAST(trim(song_hotness) AS FLOAT) + CAST(0.0 AS FLOAT) END AS v FROM song_info)
  WHERE artist_id <> '' AND track_id <> '' AND v IS NOT NULL
), p AS (
  SELECT DISTINCT term, track_id, song_hotness FROM h JOIN s USING (artist_id)
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY term
                                    ORDER BY song_hotness DESC, track_id) AS INTEGER) AS position
  FROM p
)
SELECT term, position, track_id, song_hotness FROM r WHERE position <= 5
