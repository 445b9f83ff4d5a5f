-- Per feed and mode: summed per-route stops beside the distinct stops (NULL counts once).
WITH trs AS (
WITH rs AS (
WITH winners AS (
WITH counts AS (
WITH t AS (
  SELECT DISTINCT feed_id, trip_id, route_id, direction_id FROM trips
), c AS (
  SELECT feed_id, trip_id, count(*) AS n
  FROM (SELECT DISTINCT * FROM stop_times) GROUP BY ALL
)
SELECT t.feed_id, t.trip_id, t.route_id,
       CASE WHEN regexp_full_match(trim(direction_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+')
            THEN try_cast(trim(direction_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END AS direction_id,
       CAST(coalesce(c.n, 1) AS BIGINT) AS num
FROM t LEFT JOIN c USING (feed_id, trip_id)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY feed_id, route_id, direction_id
                               ORDER BY num DESC, trip_id ASC) AS rk
  FROM counts
)
SELECT feed_id, route_id, direction_id, trip_id, num FROM ranked WHERE rk = 1
), calls AS (SELECT DISTINCT feed_id, trip_id, stop_id, stop_sequence FROM stop_times)
SELECT DISTINCT w.feed_id, w.route_id, c.stop_id
FROM winners w LEFT JOIN calls c USING (feed_id, trip_id)
), typed AS (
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
), modes(route_type, route_type_name, route_type_desc) AS (
  VALUES (0, 'Tram, Streetcar, Light rail', 'Any light rail or street level system within a metropolitan area'),
         (1, 'Subway, Metro', 'Any underground rail system within a metropolitan area'),
         (2, 'Rail', 'Used for intercity or long-distance travel'),
         (3, 'Bus', 'Used for short- and long-distance bus routes'),
         (4, 'Ferry', 'Used for short- and long-distance boat service'),
         (5, 'Cable car', 'Used for street-level cable cars where the cable runs beneath the car'),
         (6, 'Gondola, Suspended cable car', 'Typically used for aerial cable cars where the car is suspended from the cable'),
         (7, 'Funicular', 'Any rail system designed for steep inclines')
), coded AS (
  SELECT feed_id, route_id, trim(route_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS c FROM layer
)
SELECT feed_id, route_id, CAST(m.route_type AS INTEGER) AS route_type, route_type_name, route_type_desc
FROM coded JOIN modes m
  ON regexp_full_match(c, '[+-]?[0-9]+') AND try_cast(c AS BIGINT) = m.route_type
)
SELECT rs.feed_id, rs.route_id, typed.route_type_name AS type, rs.stop_id
FROM rs JOIN typed USING (feed_id, route_id)
), per_mode AS (
  SELECT feed_id, type, CAST(count(*) AS BIGINT) AS stopsNumber,
         CAST(count(DISTINCT stop_id) + max(CASE WHEN stop_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct_stops
  FROM trs GROUP BY ALL
)
SELECT feed_id, type, stopsNumber, n_distinct_stops FROM per_mode
