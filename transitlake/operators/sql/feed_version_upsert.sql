-- Current accepted version per source: latest published_at, ties to the larger feed_id.
WITH acc AS (
WITH b AS (
  SELECT feed_id, list_transform(members, lambda m: regexp_extract(m, '([^/]*)$', 1)) AS bases FROM feeds
)
SELECT feed_id, list_contains(bases, 'shapes.txt') AS accepted,
       list_sort(list_filter(['routes.txt', 'shapes.txt', 'stop_times.txt', 'stops.txt', 'trips.txt'],
                             lambda x: NOT list_contains(bases, x))) AS missing
FROM b
), v AS (
  SELECT f.source_id, f.feed_id, f.published_at FROM feeds f JOIN acc USING (feed_id) WHERE acc.accepted
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY published_at DESC, feed_id DESC) AS rk,
         count(*) OVER (PARTITION BY source_id) AS n_versions
  FROM v
)
SELECT source_id, feed_id, published_at, CAST(n_versions AS BIGINT) AS n_versions FROM ranked WHERE rk = 1
