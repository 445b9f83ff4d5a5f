-- Route directions where two or more trips share the largest call count.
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
), mx AS (
  SELECT feed_id, route_id, direction_id, max(num) AS num FROM counts GROUP BY ALL
)
SELECT c.feed_id, c.route_id, c.direction_id, c.num, CAST(count(*) AS BIGINT) AS n_tied, min(c.trip_id) AS winner
FROM counts c JOIN mx ON c.feed_id = mx.feed_id AND c.route_id = mx.route_id
  AND c.direction_id IS NOT DISTINCT FROM mx.direction_id AND c.num = mx.num
GROUP BY c.feed_id, c.route_id, c.direction_id, c.num
HAVING count(*) >= 2
