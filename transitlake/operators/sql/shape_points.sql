-- Distinct valid shape vertices: whole-number sequence, finite in-range coordinates.
WITH t AS (
  SELECT feed_id, shape_id,
         trim(shape_pt_sequence, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS s,
         trim(shape_pt_lon, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS x,
         trim(shape_pt_lat, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS y
  FROM shapes
), p AS (
  SELECT feed_id, shape_id,
         CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN try_cast(s AS BIGINT) END AS seq,
         CASE WHEN regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN try_cast(x AS DOUBLE) END AS lon,
         CASE WHEN regexp_full_match(y, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN try_cast(y AS DOUBLE) END AS lat
  FROM t
)
SELECT DISTINCT feed_id, shape_id, seq, lon, lat
FROM p
WHERE seq IS NOT NULL AND isfinite(lon) AND isfinite(lat)
  AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
