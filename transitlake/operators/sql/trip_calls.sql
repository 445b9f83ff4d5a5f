-- Every distinct trip with each of its distinct calls; a trip without calls gives one NULL stop.
WITH t AS (SELECT DISTINCT feed_id, trip_id, route_id, direction_id FROM trips),
c AS (SELECT DISTINCT * FROM stop_times)
SELECT t.feed_id, t.trip_id, t.route_id,
       CASE WHEN regexp_full_match(trim(t.direction_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+')
            THEN try_cast(trim(t.direction_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END AS direction_id,
       c.stop_id
FROM t LEFT JOIN c USING (feed_id, trip_id)
