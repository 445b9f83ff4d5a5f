-- Per route and direction (NULL its own group): most calls, ties to the smallest trip_id.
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
