-- Distinct routes per raw route_type text, with the basic mode it names.
WITH r AS (SELECT DISTINCT feed_id, route_id, route_type FROM routes),
modes(code, name) AS (
  VALUES (0, 'Tram, Streetcar, Light rail'), (1, 'Subway, Metro'), (2, 'Rail'), (3, 'Bus'),
         (4, 'Ferry'), (5, 'Cable car'), (6, 'Gondola, Suspended cable car'), (7, 'Funicular')
), c AS (
  SELECT feed_id, route_type, CAST(count(*) AS BIGINT) AS n_routes,
         CASE WHEN regexp_full_match(trim(route_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+')
              THEN try_cast(trim(route_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS code
  FROM r GROUP BY feed_id, route_type
)
SELECT c.feed_id, c.route_type, c.n_routes, m.name AS mode, m.name IS NOT NULL AS usable
FROM c LEFT JOIN modes m USING (code)
