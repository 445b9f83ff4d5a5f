-- Per feed and layer: geometry type, SRID, rows and rows without geometry.
WITH layer AS (
WITH pts AS (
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
), stats AS (
  SELECT feed_id, shape_id, count(*) AS n_points FROM pts GROUP BY ALL
), pairs AS (
  SELECT DISTINCT t.feed_id, t.route_id, t.shape_id
  FROM trips t WHERE t.shape_id IS NOT NULL AND t.shape_id <> ''
), r AS (
  SELECT DISTINCT feed_id, route_id, route_type, route_short_name, route_long_name FROM routes
), per_route AS (
  SELECT p.feed_id, p.route_id, count(*) AS n_shapes, bool_or(s.n_points >= 2) AS has_line
  FROM pairs p JOIN stats s USING (feed_id, shape_id)
  GROUP BY ALL
)
SELECT r.feed_id, r.route_id, r.route_type, r.route_short_name, r.route_long_name,
       CAST(n_shapes AS BIGINT) AS n_shapes, has_line
FROM r JOIN per_route USING (feed_id, route_id)
), pts AS (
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
)
SELECT feed_id, 'routes' AS layer, 'MULTILINESTRING' AS geometry_type, 4326 AS srid,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE NOT has_line) AS BIGINT) AS n_null
FROM layer GROUP BY feed_id
UNION ALL
SELECT feed_id, 'stops', 'POINT', 4326, CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE NOT has_point) AS BIGINT)
FROM pts GROUP BY feed_id
