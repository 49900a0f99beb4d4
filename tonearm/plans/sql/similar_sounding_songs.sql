-- Each track's five closest others, by comparing all pairs of current tracks.
WITH t AS (
  SELECT track_id,
         CASE WHEN regexp_full_match(trim(tempo), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(tempo) AS FLOAT)) THEN TRY_CAST(trim(tempo) AS FLOAT) + CAST(0.0 AS FLOAT) END AS tempo,
         CASE WHEN regexp_full_match(trim(loudness), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(loudness) AS FLOAT)) THEN TRY_CAST(trim(loudness) AS FLOAT) + CAST(0.0 AS FLOAT) END AS loudness,
         CASE WHEN regexp_full_match(trim(duration), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(duration) AS FLOAT)) THEN TRY_CAST(trim(duration) AS FLOAT) + CAST(0.0 AS FLOAT) END AS duration
  FROM song_info WHERE track_id <> ''
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY updated_at DESC, source_file DESC, line_no DESC) = 1
),
v AS (SELECT track_id, tempo::DOUBLE AS x, loudness::DOUBLE AS y, duration::DOUBLE AS z
      FROM t WHERE tempo IS NOT NULL AND loudness IS NOT NULL AND duration IS NOT NULL),
m AS (SELECT avg(x) AS ax, avg(y) AS ay, avg(z) AS az, stddev_pop(x) AS sx, stddev_pop(y) AS sy, stddev_pop(z) AS sz FROM v),
s AS (SELECT track_id, (x - ax) / sx AS x, (y - ay) / sy AS y, (z - az) / sz AS z FROM v, m),
p AS (SELECT a.track_id, b.track_id AS other_track_id,
             sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2) AS distance
      FROM s a JOIN s b ON a.track_id <> b.track_id)
SELECT track_id, position::INTEGER AS position, other_track_id, distance
FROM (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY distance, other_track_id) AS position FROM p)
WHERE position <= 5
