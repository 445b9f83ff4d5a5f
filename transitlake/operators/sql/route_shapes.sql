-- Distinct route and shape pairs named by trips.
SELECT DISTINCT feed_id, route_id, shape_id
FROM trips
WHERE shape_id IS NOT NULL AND shape_id <> ''
