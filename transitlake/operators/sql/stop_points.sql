-- Every stop with its point when both trimmed coordinates are finite and in range.
WITH t AS (
  SELECT feed_id, stop_id, stop_code, stop_name,
         trim(stop_lon, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS x, trim(stop_lat, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS y FROM stops
), p AS (
  SELECT *,
         CASE WHEN regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN try_cast(x AS DOUBLE) END AS lon0,
         CASE WHEN regexp_full_match(y, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN try_cast(y AS DOUBLE) END AS lat0
  FROM t
), o AS (
  SELECT *, coalesce(isfinite(lon0) AND isfinite(lat0) AND lon0 BETWEEN -180 AND 180
                     AND lat0 BETWEEN -90 AND 90, false) AS ok FROM p
)
SELECT feed_id, stop_id, stop_code, stop_name,
       CASE WHEN ok THEN lon0 END AS lon, CASE WHEN ok THEN lat0 END AS lat, ok AS has_point
FROM o
