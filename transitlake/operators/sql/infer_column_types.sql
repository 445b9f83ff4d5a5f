-- Per feed, table and column: bigint, double or string from the present values.
SELECT feed_id, 'agency' AS table_name, 'agency_id' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (agency_id IS NOT NULL AND trim(agency_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (agency_id IS NOT NULL AND trim(agency_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(agency_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(agency_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (agency_id IS NOT NULL AND trim(agency_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(agency_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(agency_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM agency GROUP BY feed_id
UNION ALL
SELECT feed_id, 'agency' AS table_name, 'agency_name' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (agency_name IS NOT NULL AND trim(agency_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (agency_name IS NOT NULL AND trim(agency_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(agency_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(agency_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (agency_name IS NOT NULL AND trim(agency_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(agency_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(agency_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM agency GROUP BY feed_id
UNION ALL
SELECT feed_id, 'agency' AS table_name, 'agency_url' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (agency_url IS NOT NULL AND trim(agency_url, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (agency_url IS NOT NULL AND trim(agency_url, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(agency_url, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(agency_url, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (agency_url IS NOT NULL AND trim(agency_url, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(agency_url, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(agency_url, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM agency GROUP BY feed_id
UNION ALL
SELECT feed_id, 'agency' AS table_name, 'agency_timezone' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (agency_timezone IS NOT NULL AND trim(agency_timezone, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (agency_timezone IS NOT NULL AND trim(agency_timezone, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(agency_timezone, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(agency_timezone, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (agency_timezone IS NOT NULL AND trim(agency_timezone, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(agency_timezone, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(agency_timezone, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM agency GROUP BY feed_id
UNION ALL
SELECT feed_id, 'agency' AS table_name, 'agency_lang' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (agency_lang IS NOT NULL AND trim(agency_lang, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (agency_lang IS NOT NULL AND trim(agency_lang, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(agency_lang, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(agency_lang, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (agency_lang IS NOT NULL AND trim(agency_lang, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(agency_lang, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(agency_lang, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM agency GROUP BY feed_id
UNION ALL
SELECT feed_id, 'agency' AS table_name, 'agency_phone' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (agency_phone IS NOT NULL AND trim(agency_phone, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (agency_phone IS NOT NULL AND trim(agency_phone, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(agency_phone, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(agency_phone, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (agency_phone IS NOT NULL AND trim(agency_phone, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(agency_phone, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(agency_phone, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM agency GROUP BY feed_id
UNION ALL
SELECT feed_id, 'agency' AS table_name, 'agency_fare_url' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (agency_fare_url IS NOT NULL AND trim(agency_fare_url, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (agency_fare_url IS NOT NULL AND trim(agency_fare_url, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(agency_fare_url, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(agency_fare_url, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (agency_fare_url IS NOT NULL AND trim(agency_fare_url, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(agency_fare_url, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(agency_fare_url, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM agency GROUP BY feed_id
UNION ALL
SELECT feed_id, 'routes' AS table_name, 'route_id' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (route_id IS NOT NULL AND trim(route_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (route_id IS NOT NULL AND trim(route_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(route_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(route_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (route_id IS NOT NULL AND trim(route_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(route_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(route_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM routes GROUP BY feed_id
UNION ALL
SELECT feed_id, 'routes' AS table_name, 'agency_id' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (agency_id IS NOT NULL AND trim(agency_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (agency_id IS NOT NULL AND trim(agency_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(agency_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(agency_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (agency_id IS NOT NULL AND trim(agency_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(agency_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(agency_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM routes GROUP BY feed_id
UNION ALL
SELECT feed_id, 'routes' AS table_name, 'route_short_name' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (route_short_name IS NOT NULL AND trim(route_short_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (route_short_name IS NOT NULL AND trim(route_short_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(route_short_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(route_short_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (route_short_name IS NOT NULL AND trim(route_short_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(route_short_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(route_short_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM routes GROUP BY feed_id
UNION ALL
SELECT feed_id, 'routes' AS table_name, 'route_long_name' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (route_long_name IS NOT NULL AND trim(route_long_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (route_long_name IS NOT NULL AND trim(route_long_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(route_long_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(route_long_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (route_long_name IS NOT NULL AND trim(route_long_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(route_long_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(route_long_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM routes GROUP BY feed_id
UNION ALL
SELECT feed_id, 'routes' AS table_name, 'route_desc' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (route_desc IS NOT NULL AND trim(route_desc, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (route_desc IS NOT NULL AND trim(route_desc, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(route_desc, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(route_desc, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (route_desc IS NOT NULL AND trim(route_desc, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(route_desc, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(route_desc, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM routes GROUP BY feed_id
UNION ALL
SELECT feed_id, 'routes' AS table_name, 'route_type' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (route_type IS NOT NULL AND trim(route_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (route_type IS NOT NULL AND trim(route_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(route_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(route_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (route_type IS NOT NULL AND trim(route_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(route_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(route_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM routes GROUP BY feed_id
UNION ALL
SELECT feed_id, 'routes' AS table_name, 'route_url' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (route_url IS NOT NULL AND trim(route_url, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (route_url IS NOT NULL AND trim(route_url, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(route_url, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(route_url, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (route_url IS NOT NULL AND trim(route_url, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(route_url, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(route_url, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM routes GROUP BY feed_id
UNION ALL
SELECT feed_id, 'routes' AS table_name, 'route_color' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (route_color IS NOT NULL AND trim(route_color, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (route_color IS NOT NULL AND trim(route_color, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(route_color, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(route_color, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (route_color IS NOT NULL AND trim(route_color, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(route_color, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(route_color, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM routes GROUP BY feed_id
UNION ALL
SELECT feed_id, 'routes' AS table_name, 'route_text_color' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (route_text_color IS NOT NULL AND trim(route_text_color, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (route_text_color IS NOT NULL AND trim(route_text_color, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(route_text_color, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(route_text_color, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (route_text_color IS NOT NULL AND trim(route_text_color, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(route_text_color, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(route_text_color, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM routes GROUP BY feed_id
UNION ALL
SELECT feed_id, 'trips' AS table_name, 'trip_id' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (trip_id IS NOT NULL AND trim(trip_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (trip_id IS NOT NULL AND trim(trip_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(trip_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(trip_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (trip_id IS NOT NULL AND trim(trip_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(trip_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(trip_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM trips GROUP BY feed_id
UNION ALL
SELECT feed_id, 'trips' AS table_name, 'route_id' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (route_id IS NOT NULL AND trim(route_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (route_id IS NOT NULL AND trim(route_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(route_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(route_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (route_id IS NOT NULL AND trim(route_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(route_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(route_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM trips GROUP BY feed_id
UNION ALL
SELECT feed_id, 'trips' AS table_name, 'service_id' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (service_id IS NOT NULL AND trim(service_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (service_id IS NOT NULL AND trim(service_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(service_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(service_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (service_id IS NOT NULL AND trim(service_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(service_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(service_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM trips GROUP BY feed_id
UNION ALL
SELECT feed_id, 'trips' AS table_name, 'trip_headsign' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (trip_headsign IS NOT NULL AND trim(trip_headsign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (trip_headsign IS NOT NULL AND trim(trip_headsign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(trip_headsign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(trip_headsign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (trip_headsign IS NOT NULL AND trim(trip_headsign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(trip_headsign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(trip_headsign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM trips GROUP BY feed_id
UNION ALL
SELECT feed_id, 'trips' AS table_name, 'direction_id' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (direction_id IS NOT NULL AND trim(direction_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (direction_id IS NOT NULL AND trim(direction_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(direction_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(direction_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (direction_id IS NOT NULL AND trim(direction_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(direction_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(direction_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM trips GROUP BY feed_id
UNION ALL
SELECT feed_id, 'trips' AS table_name, 'block_id' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (block_id IS NOT NULL AND trim(block_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (block_id IS NOT NULL AND trim(block_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(block_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(block_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (block_id IS NOT NULL AND trim(block_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(block_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(block_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM trips GROUP BY feed_id
UNION ALL
SELECT feed_id, 'trips' AS table_name, 'shape_id' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (shape_id IS NOT NULL AND trim(shape_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (shape_id IS NOT NULL AND trim(shape_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(shape_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(shape_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (shape_id IS NOT NULL AND trim(shape_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(shape_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(shape_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM trips GROUP BY feed_id
UNION ALL
SELECT feed_id, 'trips' AS table_name, 'wheelchair_accessible' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (wheelchair_accessible IS NOT NULL AND trim(wheelchair_accessible, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (wheelchair_accessible IS NOT NULL AND trim(wheelchair_accessible, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(wheelchair_accessible, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(wheelchair_accessible, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (wheelchair_accessible IS NOT NULL AND trim(wheelchair_accessible, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(wheelchair_accessible, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(wheelchair_accessible, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM trips GROUP BY feed_id
UNION ALL
SELECT feed_id, 'stop_times' AS table_name, 'trip_id' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (trip_id IS NOT NULL AND trim(trip_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (trip_id IS NOT NULL AND trim(trip_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(trip_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(trip_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (trip_id IS NOT NULL AND trim(trip_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(trip_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(trip_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM stop_times GROUP BY feed_id
UNION ALL
SELECT feed_id, 'stop_times' AS table_name, 'arrival_time' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (arrival_time IS NOT NULL AND trim(arrival_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (arrival_time IS NOT NULL AND trim(arrival_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(arrival_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(arrival_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (arrival_time IS NOT NULL AND trim(arrival_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(arrival_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(arrival_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM stop_times GROUP BY feed_id
UNION ALL
SELECT feed_id, 'stop_times' AS table_name, 'departure_time' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (departure_time IS NOT NULL AND trim(departure_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (departure_time IS NOT NULL AND trim(departure_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(departure_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(departure_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (departure_time IS NOT NULL AND trim(departure_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(departure_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(departure_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM stop_times GROUP BY feed_id
UNION ALL
SELECT feed_id, 'stop_times' AS table_name, 'stop_id' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (stop_id IS NOT NULL AND trim(stop_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (stop_id IS NOT NULL AND trim(stop_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(stop_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(stop_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (stop_id IS NOT NULL AND trim(stop_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(stop_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(stop_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM stop_times GROUP BY feed_id
UNION ALL
SELECT feed_id, 'stop_times' AS table_name, 'stop_sequence' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (stop_sequence IS NOT NULL AND trim(stop_sequence, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (stop_sequence IS NOT NULL AND trim(stop_sequence, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(stop_sequence, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(stop_sequence, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (stop_sequence IS NOT NULL AND trim(stop_sequence, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(stop_sequence, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(stop_sequence, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM stop_times GROUP BY feed_id
UNION ALL
SELECT feed_id, 'stop_times' AS table_name, 'stop_headsign' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (stop_headsign IS NOT NULL AND trim(stop_headsign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (stop_headsign IS NOT NULL AND trim(stop_headsign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(stop_headsign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(stop_headsign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (stop_headsign IS NOT NULL AND trim(stop_headsign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(stop_headsign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(stop_headsign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM stop_times GROUP BY feed_id
UNION ALL
SELECT feed_id, 'stop_times' AS table_name, 'pickup_type' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (pickup_type IS NOT NULL AND trim(pickup_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (pickup_type IS NOT NULL AND trim(pickup_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(pickup_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(pickup_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (pickup_type IS NOT NULL AND trim(pickup_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(pickup_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(pickup_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM stop_times GROUP BY feed_id
UNION ALL
SELECT feed_id, 'stop_times' AS table_name, 'drop_off_type' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (drop_off_type IS NOT NULL AND trim(drop_off_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (drop_off_type IS NOT NULL AND trim(drop_off_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(drop_off_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(drop_off_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (drop_off_type IS NOT NULL AND trim(drop_off_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(drop_off_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(drop_off_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM stop_times GROUP BY feed_id
UNION ALL
SELECT feed_id, 'stop_times' AS table_name, 'shape_dist_traveled' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (shape_dist_traveled IS NOT NULL AND trim(shape_dist_traveled, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (shape_dist_traveled IS NOT NULL AND trim(shape_dist_traveled, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(shape_dist_traveled, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(shape_dist_traveled, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (shape_dist_traveled IS NOT NULL AND trim(shape_dist_traveled, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(shape_dist_traveled, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(shape_dist_traveled, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM stop_times GROUP BY feed_id
UNION ALL
SELECT feed_id, 'stop_times' AS table_name, 'timepoint' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (timepoint IS NOT NULL AND trim(timepoint, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (timepoint IS NOT NULL AND trim(timepoint, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(timepoint, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(timepoint, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (timepoint IS NOT NULL AND trim(timepoint, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(timepoint, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(timepoint, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM stop_times GROUP BY feed_id
UNION ALL
SELECT feed_id, 'stops' AS table_name, 'stop_id' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (stop_id IS NOT NULL AND trim(stop_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (stop_id IS NOT NULL AND trim(stop_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(stop_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(stop_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (stop_id IS NOT NULL AND trim(stop_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(stop_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(stop_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM stops GROUP BY feed_id
UNION ALL
SELECT feed_id, 'stops' AS table_name, 'stop_code' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (stop_code IS NOT NULL AND trim(stop_code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (stop_code IS NOT NULL AND trim(stop_code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(stop_code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(stop_code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (stop_code IS NOT NULL AND trim(stop_code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(stop_code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(stop_code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM stops GROUP BY feed_id
UNION ALL
SELECT feed_id, 'stops' AS table_name, 'stop_name' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (stop_name IS NOT NULL AND trim(stop_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (stop_name IS NOT NULL AND trim(stop_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(stop_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(stop_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (stop_name IS NOT NULL AND trim(stop_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(stop_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(stop_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM stops GROUP BY feed_id
UNION ALL
SELECT feed_id, 'stops' AS table_name, 'stop_desc' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (stop_desc IS NOT NULL AND trim(stop_desc, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (stop_desc IS NOT NULL AND trim(stop_desc, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(stop_desc, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(stop_desc, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (stop_desc IS NOT NULL AND trim(stop_desc, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(stop_desc, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(stop_desc, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM stops GROUP BY feed_id
UNION ALL
SELECT feed_id, 'stops' AS table_name, 'stop_lat' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (stop_lat IS NOT NULL AND trim(stop_lat, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (stop_lat IS NOT NULL AND trim(stop_lat, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(stop_lat, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(stop_lat, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (stop_lat IS NOT NULL AND trim(stop_lat, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(stop_lat, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(stop_lat, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM stops GROUP BY feed_id
UNION ALL
SELECT feed_id, 'stops' AS table_name, 'stop_lon' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (stop_lon IS NOT NULL AND trim(stop_lon, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (stop_lon IS NOT NULL AND trim(stop_lon, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(stop_lon, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(stop_lon, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (stop_lon IS NOT NULL AND trim(stop_lon, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(stop_lon, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(stop_lon, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM stops GROUP BY feed_id
UNION ALL
SELECT feed_id, 'stops' AS table_name, 'zone_id' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (zone_id IS NOT NULL AND trim(zone_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (zone_id IS NOT NULL AND trim(zone_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(zone_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(zone_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (zone_id IS NOT NULL AND trim(zone_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(zone_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(zone_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM stops GROUP BY feed_id
UNION ALL
SELECT feed_id, 'stops' AS table_name, 'location_type' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (location_type IS NOT NULL AND trim(location_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (location_type IS NOT NULL AND trim(location_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(location_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(location_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (location_type IS NOT NULL AND trim(location_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(location_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(location_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM stops GROUP BY feed_id
UNION ALL
SELECT feed_id, 'stops' AS table_name, 'parent_station' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (parent_station IS NOT NULL AND trim(parent_station, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (parent_station IS NOT NULL AND trim(parent_station, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(parent_station, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(parent_station, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (parent_station IS NOT NULL AND trim(parent_station, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(parent_station, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(parent_station, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM stops GROUP BY feed_id
UNION ALL
SELECT feed_id, 'stops' AS table_name, 'wheelchair_boarding' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (wheelchair_boarding IS NOT NULL AND trim(wheelchair_boarding, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (wheelchair_boarding IS NOT NULL AND trim(wheelchair_boarding, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(wheelchair_boarding, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(wheelchair_boarding, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (wheelchair_boarding IS NOT NULL AND trim(wheelchair_boarding, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(wheelchair_boarding, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(wheelchair_boarding, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM stops GROUP BY feed_id
UNION ALL
SELECT feed_id, 'shapes' AS table_name, 'shape_id' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (shape_id IS NOT NULL AND trim(shape_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (shape_id IS NOT NULL AND trim(shape_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(shape_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(shape_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (shape_id IS NOT NULL AND trim(shape_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(shape_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(shape_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM shapes GROUP BY feed_id
UNION ALL
SELECT feed_id, 'shapes' AS table_name, 'shape_pt_lat' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (shape_pt_lat IS NOT NULL AND trim(shape_pt_lat, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (shape_pt_lat IS NOT NULL AND trim(shape_pt_lat, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(shape_pt_lat, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(shape_pt_lat, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (shape_pt_lat IS NOT NULL AND trim(shape_pt_lat, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(shape_pt_lat, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(shape_pt_lat, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM shapes GROUP BY feed_id
UNION ALL
SELECT feed_id, 'shapes' AS table_name, 'shape_pt_lon' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (shape_pt_lon IS NOT NULL AND trim(shape_pt_lon, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (shape_pt_lon IS NOT NULL AND trim(shape_pt_lon, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(shape_pt_lon, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(shape_pt_lon, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (shape_pt_lon IS NOT NULL AND trim(shape_pt_lon, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(shape_pt_lon, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(shape_pt_lon, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM shapes GROUP BY feed_id
UNION ALL
SELECT feed_id, 'shapes' AS table_name, 'shape_pt_sequence' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (shape_pt_sequence IS NOT NULL AND trim(shape_pt_sequence, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (shape_pt_sequence IS NOT NULL AND trim(shape_pt_sequence, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(shape_pt_sequence, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(shape_pt_sequence, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (shape_pt_sequence IS NOT NULL AND trim(shape_pt_sequence, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(shape_pt_sequence, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(shape_pt_sequence, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM shapes GROUP BY feed_id
UNION ALL
SELECT feed_id, 'shapes' AS table_name, 'shape_dist_traveled' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (shape_dist_traveled IS NOT NULL AND trim(shape_dist_traveled, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (shape_dist_traveled IS NOT NULL AND trim(shape_dist_traveled, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(shape_dist_traveled, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(shape_dist_traveled, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (shape_dist_traveled IS NOT NULL AND trim(shape_dist_traveled, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(shape_dist_traveled, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(shape_dist_traveled, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM shapes GROUP BY feed_id
UNION ALL
SELECT feed_id, 'calendar' AS table_name, 'service_id' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (service_id IS NOT NULL AND trim(service_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (service_id IS NOT NULL AND trim(service_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(service_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(service_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (service_id IS NOT NULL AND trim(service_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(service_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(service_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM calendar GROUP BY feed_id
UNION ALL
SELECT feed_id, 'calendar' AS table_name, 'monday' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (monday IS NOT NULL AND trim(monday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (monday IS NOT NULL AND trim(monday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(monday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(monday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (monday IS NOT NULL AND trim(monday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(monday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(monday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM calendar GROUP BY feed_id
UNION ALL
SELECT feed_id, 'calendar' AS table_name, 'tuesday' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (tuesday IS NOT NULL AND trim(tuesday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (tuesday IS NOT NULL AND trim(tuesday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(tuesday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(tuesday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (tuesday IS NOT NULL AND trim(tuesday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(tuesday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(tuesday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM calendar GROUP BY feed_id
UNION ALL
SELECT feed_id, 'calendar' AS table_name, 'wednesday' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (wednesday IS NOT NULL AND trim(wednesday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (wednesday IS NOT NULL AND trim(wednesday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(wednesday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(wednesday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (wednesday IS NOT NULL AND trim(wednesday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(wednesday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(wednesday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM calendar GROUP BY feed_id
UNION ALL
SELECT feed_id, 'calendar' AS table_name, 'thursday' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (thursday IS NOT NULL AND trim(thursday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (thursday IS NOT NULL AND trim(thursday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(thursday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(thursday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (thursday IS NOT NULL AND trim(thursday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(thursday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(thursday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM calendar GROUP BY feed_id
UNION ALL
SELECT feed_id, 'calendar' AS table_name, 'friday' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (friday IS NOT NULL AND trim(friday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (friday IS NOT NULL AND trim(friday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(friday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(friday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (friday IS NOT NULL AND trim(friday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(friday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(friday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM calendar GROUP BY feed_id
UNION ALL
SELECT feed_id, 'calendar' AS table_name, 'saturday' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (saturday IS NOT NULL AND trim(saturday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (saturday IS NOT NULL AND trim(saturday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(saturday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(saturday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (saturday IS NOT NULL AND trim(saturday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(saturday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(saturday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM calendar GROUP BY feed_id
UNION ALL
SELECT feed_id, 'calendar' AS table_name, 'sunday' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (sunday IS NOT NULL AND trim(sunday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (sunday IS NOT NULL AND trim(sunday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(sunday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(sunday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (sunday IS NOT NULL AND trim(sunday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(sunday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(sunday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM calendar GROUP BY feed_id
UNION ALL
SELECT feed_id, 'calendar' AS table_name, 'start_date' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (start_date IS NOT NULL AND trim(start_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (start_date IS NOT NULL AND trim(start_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(start_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(start_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (start_date IS NOT NULL AND trim(start_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(start_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(start_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM calendar GROUP BY feed_id
UNION ALL
SELECT feed_id, 'calendar' AS table_name, 'end_date' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (end_date IS NOT NULL AND trim(end_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (end_date IS NOT NULL AND trim(end_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(end_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(end_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (end_date IS NOT NULL AND trim(end_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(end_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(end_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM calendar GROUP BY feed_id
UNION ALL
SELECT feed_id, 'calendar_dates' AS table_name, 'service_id' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (service_id IS NOT NULL AND trim(service_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (service_id IS NOT NULL AND trim(service_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(service_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(service_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (service_id IS NOT NULL AND trim(service_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(service_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(service_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM calendar_dates GROUP BY feed_id
UNION ALL
SELECT feed_id, 'calendar_dates' AS table_name, 'date' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (date IS NOT NULL AND trim(date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (date IS NOT NULL AND trim(date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (date IS NOT NULL AND trim(date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM calendar_dates GROUP BY feed_id
UNION ALL
SELECT feed_id, 'calendar_dates' AS table_name, 'exception_type' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (exception_type IS NOT NULL AND trim(exception_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (exception_type IS NOT NULL AND trim(exception_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(exception_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(exception_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (exception_type IS NOT NULL AND trim(exception_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(exception_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(exception_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM calendar_dates GROUP BY feed_id
UNION ALL
SELECT feed_id, 'fare_attributes' AS table_name, 'fare_id' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (fare_id IS NOT NULL AND trim(fare_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (fare_id IS NOT NULL AND trim(fare_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(fare_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(fare_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (fare_id IS NOT NULL AND trim(fare_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(fare_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(fare_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM fare_attributes GROUP BY feed_id
UNION ALL
SELECT feed_id, 'fare_attributes' AS table_name, 'price' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (price IS NOT NULL AND trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (price IS NOT NULL AND trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (price IS NOT NULL AND trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM fare_attributes GROUP BY feed_id
UNION ALL
SELECT feed_id, 'fare_attributes' AS table_name, 'currency_type' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (currency_type IS NOT NULL AND trim(currency_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (currency_type IS NOT NULL AND trim(currency_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(currency_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(currency_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (currency_type IS NOT NULL AND trim(currency_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(currency_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(currency_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM fare_attributes GROUP BY feed_id
UNION ALL
SELECT feed_id, 'fare_attributes' AS table_name, 'payment_method' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (payment_method IS NOT NULL AND trim(payment_method, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (payment_method IS NOT NULL AND trim(payment_method, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(payment_method, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(payment_method, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (payment_method IS NOT NULL AND trim(payment_method, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(payment_method, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(payment_method, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM fare_attributes GROUP BY feed_id
UNION ALL
SELECT feed_id, 'fare_attributes' AS table_name, 'transfers' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (transfers IS NOT NULL AND trim(transfers, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (transfers IS NOT NULL AND trim(transfers, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(transfers, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(transfers, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (transfers IS NOT NULL AND trim(transfers, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(transfers, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(transfers, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM fare_attributes GROUP BY feed_id
UNION ALL
SELECT feed_id, 'fare_attributes' AS table_name, 'transfer_duration' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (transfer_duration IS NOT NULL AND trim(transfer_duration, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (transfer_duration IS NOT NULL AND trim(transfer_duration, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(transfer_duration, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(transfer_duration, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (transfer_duration IS NOT NULL AND trim(transfer_duration, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(transfer_duration, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(transfer_duration, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM fare_attributes GROUP BY feed_id
UNION ALL
SELECT feed_id, 'fare_rules' AS table_name, 'fare_id' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (fare_id IS NOT NULL AND trim(fare_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (fare_id IS NOT NULL AND trim(fare_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(fare_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(fare_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (fare_id IS NOT NULL AND trim(fare_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(fare_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(fare_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM fare_rules GROUP BY feed_id
UNION ALL
SELECT feed_id, 'fare_rules' AS table_name, 'route_id' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (route_id IS NOT NULL AND trim(route_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (route_id IS NOT NULL AND trim(route_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(route_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(route_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (route_id IS NOT NULL AND trim(route_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(route_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(route_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM fare_rules GROUP BY feed_id
UNION ALL
SELECT feed_id, 'fare_rules' AS table_name, 'origin_id' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (origin_id IS NOT NULL AND trim(origin_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (origin_id IS NOT NULL AND trim(origin_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(origin_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(origin_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (origin_id IS NOT NULL AND trim(origin_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(origin_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(origin_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM fare_rules GROUP BY feed_id
UNION ALL
SELECT feed_id, 'fare_rules' AS table_name, 'destination_id' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (destination_id IS NOT NULL AND trim(destination_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (destination_id IS NOT NULL AND trim(destination_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(destination_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(destination_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (destination_id IS NOT NULL AND trim(destination_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(destination_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(destination_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM fare_rules GROUP BY feed_id
UNION ALL
SELECT feed_id, 'fare_rules' AS table_name, 'contains_id' AS column_name,
  CASE WHEN count(*) FILTER (WHERE (contains_id IS NOT NULL AND trim(contains_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) = 0 THEN 'string'
       WHEN bool_and(NOT (contains_id IS NOT NULL AND trim(contains_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR (regexp_full_match(trim(contains_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(contains_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(NOT (contains_id IS NOT NULL AND trim(contains_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') OR coalesce(regexp_full_match(trim(contains_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(contains_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) THEN 'double' ELSE 'string' END AS inferred_type
FROM fare_rules GROUP BY feed_id
