-- Distinct raw shape rows that fail the vertex checks, with the reason.
WITH t AS (
  SELECT DISTINCT feed_id, shape_id, shape_pt_sequence, shape_pt_lat, shape_pt_lon FROM shapes
), p AS (
  SELECT *,
         regexp_full_match(coalesce(trim(shape_pt_sequence, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), ''), '[+-]?[0-9]+')
           AND try_cast(trim(shape_pt_sequence, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL AS seq_ok,
         CASE WHEN regexp_full_match(trim(shape_pt_lon, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(shape_pt_lon, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS lon,
         CASE WHEN regexp_full_match(trim(shape_pt_lat, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(shape_pt_lat, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS lat
  FROM t
)
SELECT feed_id, shape_id, shape_pt_sequence, shape_pt_lat, shape_pt_lon,
       CASE WHEN NOT seq_ok THEN 'sequence' ELSE 'coordinate' END AS reason
FROM p
WHERE NOT seq_ok OR NOT coalesce(isfinite(lon) AND isfinite(lat) AND abs(lon) <= 180 AND abs(lat) <= 90, false)
