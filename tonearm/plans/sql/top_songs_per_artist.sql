-- Each artist's three hottest distinct (track, song hotness) pairs.
WITH t AS (
  SELECT DISTINCT artist_id, track_id, h AS song_hotness
  FROM (SELECT artist_id, track_id, CASE WHEN regexp_full_match(trim(song_hotness), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(song_hotness) AS FLOAT)) THEN TRY_CAST(trim(song_hotness) AS FLOAT) + CAST(0.0 AS FLOAT) END AS h FROM song_info)
  WHERE artist_id <> '' AND track_id <> '' AND h IS NOT NULL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY artist_id
                                    ORDER BY song_hotness DESC, track_id) AS INTEGER) AS position
  FROM t
)
SELECT artist_id, position, track_id, song_hotness FROM r WHERE position <= 3
