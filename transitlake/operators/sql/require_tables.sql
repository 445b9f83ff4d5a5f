-- Accepted when a member's base name is shapes.txt; missing report inputs sorted.
WITH b AS (
  SELECT feed_id, list_transform(members, lambda m: regexp_extract(m, '([^/]*)$', 1)) AS bases FROM feeds
)
SELECT feed_id, list_contains(bases, 'shapes.txt') AS accepted,
       list_sort(list_filter(['routes.txt', 'shapes.txt', 'stop_times.txt', 'stops.txt', 'trips.txt'],
                             lambda x: NOT list_contains(bases, x))) AS missing
FROM b
