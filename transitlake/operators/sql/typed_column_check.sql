-- Per feed and typed column: values written and values failing the type.
SELECT feed_id, 'routes' AS table_name, 'route_type' AS column_name, 'int' AS spark_type,
       CAST(count(*) FILTER (WHERE (route_type IS NOT NULL AND trim(route_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) AS BIGINT) AS n_values,
       CAST(count(*) FILTER (WHERE (route_type IS NOT NULL AND trim(route_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') AND NOT (regexp_full_match(trim(route_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(route_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) IS NOT NULL)) AS BIGINT) AS n_invalid
FROM routes GROUP BY feed_id
UNION ALL
SELECT feed_id, 'trips' AS table_name, 'direction_id' AS column_name, 'int' AS spark_type,
       CAST(count(*) FILTER (WHERE (direction_id IS NOT NULL AND trim(direction_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) AS BIGINT) AS n_values,
       CAST(count(*) FILTER (WHERE (direction_id IS NOT NULL AND trim(direction_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') AND NOT (regexp_full_match(trim(direction_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(direction_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) IS NOT NULL)) AS BIGINT) AS n_invalid
FROM trips GROUP BY feed_id
UNION ALL
SELECT feed_id, 'calendar' AS table_name, 'monday' AS column_name, 'int' AS spark_type,
       CAST(count(*) FILTER (WHERE (monday IS NOT NULL AND trim(monday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) AS BIGINT) AS n_values,
       CAST(count(*) FILTER (WHERE (monday IS NOT NULL AND trim(monday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') AND NOT (regexp_full_match(trim(monday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(monday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) IS NOT NULL)) AS BIGINT) AS n_invalid
FROM calendar GROUP BY feed_id
UNION ALL
SELECT feed_id, 'calendar' AS table_name, 'tuesday' AS column_name, 'int' AS spark_type,
       CAST(count(*) FILTER (WHERE (tuesday IS NOT NULL AND trim(tuesday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) AS BIGINT) AS n_values,
       CAST(count(*) FILTER (WHERE (tuesday IS NOT NULL AND trim(tuesday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') AND NOT (regexp_full_match(trim(tuesday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(tuesday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) IS NOT NULL)) AS BIGINT) AS n_invalid
FROM calendar GROUP BY feed_id
UNION ALL
SELECT feed_id, 'calendar' AS table_name, 'wednesday' AS column_name, 'int' AS spark_type,
       CAST(count(*) FILTER (WHERE (wednesday IS NOT NULL AND trim(wednesday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) AS BIGINT) AS n_values,
       CAST(count(*) FILTER (WHERE (wednesday IS NOT NULL AND trim(wednesday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') AND NOT (regexp_full_match(trim(wednesday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(wednesday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) IS NOT NULL)) AS BIGINT) AS n_invalid
FROM calendar GROUP BY feed_id
UNION ALL
SELECT feed_id, 'calendar' AS table_name, 'thursday' AS column_name, 'int' AS spark_type,
       CAST(count(*) FILTER (WHERE (thursday IS NOT NULL AND trim(thursday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) AS BIGINT) AS n_values,
       CAST(count(*) FILTER (WHERE (thursday IS NOT NULL AND trim(thursday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') AND NOT (regexp_full_match(trim(thursday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(thursday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) IS NOT NULL)) AS BIGINT) AS n_invalid
FROM calendar GROUP BY feed_id
UNION ALL
SELECT feed_id, 'calendar' AS table_name, 'friday' AS column_name, 'int' AS spark_type,
       CAST(count(*) FILTER (WHERE (friday IS NOT NULL AND trim(friday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) AS BIGINT) AS n_values,
       CAST(count(*) FILTER (WHERE (friday IS NOT NULL AND trim(friday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') AND NOT (regexp_full_match(trim(friday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(friday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) IS NOT NULL)) AS BIGINT) AS n_invalid
FROM calendar GROUP BY feed_id
UNION ALL
SELECT feed_id, 'calendar' AS table_name, 'saturday' AS column_name, 'int' AS spark_type,
       CAST(count(*) FILTER (WHERE (saturday IS NOT NULL AND trim(saturday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) AS BIGINT) AS n_values,
       CAST(count(*) FILTER (WHERE (saturday IS NOT NULL AND trim(saturday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') AND NOT (regexp_full_match(trim(saturday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(saturday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) IS NOT NULL)) AS BIGINT) AS n_invalid
FROM calendar GROUP BY feed_id
UNION ALL
SELECT feed_id, 'calendar' AS table_name, 'sunday' AS column_name, 'int' AS spark_type,
       CAST(count(*) FILTER (WHERE (sunday IS NOT NULL AND trim(sunday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) AS BIGINT) AS n_values,
       CAST(count(*) FILTER (WHERE (sunday IS NOT NULL AND trim(sunday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') AND NOT (regexp_full_match(trim(sunday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(sunday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) IS NOT NULL)) AS BIGINT) AS n_invalid
FROM calendar GROUP BY feed_id
UNION ALL
SELECT feed_id, 'calendar_dates' AS table_name, 'exception_type' AS column_name, 'int' AS spark_type,
       CAST(count(*) FILTER (WHERE (exception_type IS NOT NULL AND trim(exception_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) AS BIGINT) AS n_values,
       CAST(count(*) FILTER (WHERE (exception_type IS NOT NULL AND trim(exception_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') AND NOT (regexp_full_match(trim(exception_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(exception_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) IS NOT NULL)) AS BIGINT) AS n_invalid
FROM calendar_dates GROUP BY feed_id
UNION ALL
SELECT feed_id, 'fare_attributes' AS table_name, 'payment_method' AS column_name, 'int' AS spark_type,
       CAST(count(*) FILTER (WHERE (payment_method IS NOT NULL AND trim(payment_method, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) AS BIGINT) AS n_values,
       CAST(count(*) FILTER (WHERE (payment_method IS NOT NULL AND trim(payment_method, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') AND NOT (regexp_full_match(trim(payment_method, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(payment_method, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) IS NOT NULL)) AS BIGINT) AS n_invalid
FROM fare_attributes GROUP BY feed_id
UNION ALL
SELECT feed_id, 'fare_attributes' AS table_name, 'transfers' AS column_name, 'int' AS spark_type,
       CAST(count(*) FILTER (WHERE (transfers IS NOT NULL AND trim(transfers, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) AS BIGINT) AS n_values,
       CAST(count(*) FILTER (WHERE (transfers IS NOT NULL AND trim(transfers, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') AND NOT (regexp_full_match(trim(transfers, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(transfers, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) IS NOT NULL)) AS BIGINT) AS n_invalid
FROM fare_attributes GROUP BY feed_id
UNION ALL
SELECT feed_id, 'fare_attributes' AS table_name, 'transfer_duration' AS column_name, 'int' AS spark_type,
       CAST(count(*) FILTER (WHERE (transfer_duration IS NOT NULL AND trim(transfer_duration, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) AS BIGINT) AS n_values,
       CAST(count(*) FILTER (WHERE (transfer_duration IS NOT NULL AND trim(transfer_duration, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') AND NOT (regexp_full_match(trim(transfer_duration, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(transfer_duration, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) IS NOT NULL)) AS BIGINT) AS n_invalid
FROM fare_attributes GROUP BY feed_id
UNION ALL
SELECT feed_id, 'stop_times' AS table_name, 'stop_sequence' AS column_name, 'bigint' AS spark_type,
       CAST(count(*) FILTER (WHERE (stop_sequence IS NOT NULL AND trim(stop_sequence, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) AS BIGINT) AS n_values,
       CAST(count(*) FILTER (WHERE (stop_sequence IS NOT NULL AND trim(stop_sequence, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') AND NOT (regexp_full_match(trim(stop_sequence, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(stop_sequence, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) AS BIGINT) AS n_invalid
FROM stop_times GROUP BY feed_id
UNION ALL
SELECT feed_id, 'shapes' AS table_name, 'shape_pt_sequence' AS column_name, 'bigint' AS spark_type,
       CAST(count(*) FILTER (WHERE (shape_pt_sequence IS NOT NULL AND trim(shape_pt_sequence, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) AS BIGINT) AS n_values,
       CAST(count(*) FILTER (WHERE (shape_pt_sequence IS NOT NULL AND trim(shape_pt_sequence, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') AND NOT (regexp_full_match(trim(shape_pt_sequence, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(shape_pt_sequence, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) AS BIGINT) AS n_invalid
FROM shapes GROUP BY feed_id
UNION ALL
SELECT feed_id, 'stops' AS table_name, 'stop_lat' AS column_name, 'double' AS spark_type,
       CAST(count(*) FILTER (WHERE (stop_lat IS NOT NULL AND trim(stop_lat, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) AS BIGINT) AS n_values,
       CAST(count(*) FILTER (WHERE (stop_lat IS NOT NULL AND trim(stop_lat, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') AND NOT coalesce(regexp_full_match(trim(stop_lat, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(stop_lat, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) AS BIGINT) AS n_invalid
FROM stops GROUP BY feed_id
UNION ALL
SELECT feed_id, 'stops' AS table_name, 'stop_lon' AS column_name, 'double' AS spark_type,
       CAST(count(*) FILTER (WHERE (stop_lon IS NOT NULL AND trim(stop_lon, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) AS BIGINT) AS n_values,
       CAST(count(*) FILTER (WHERE (stop_lon IS NOT NULL AND trim(stop_lon, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') AND NOT coalesce(regexp_full_match(trim(stop_lon, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(stop_lon, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) AS BIGINT) AS n_invalid
FROM stops GROUP BY feed_id
UNION ALL
SELECT feed_id, 'shapes' AS table_name, 'shape_pt_lat' AS column_name, 'double' AS spark_type,
       CAST(count(*) FILTER (WHERE (shape_pt_lat IS NOT NULL AND trim(shape_pt_lat, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) AS BIGINT) AS n_values,
       CAST(count(*) FILTER (WHERE (shape_pt_lat IS NOT NULL AND trim(shape_pt_lat, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') AND NOT coalesce(regexp_full_match(trim(shape_pt_lat, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(shape_pt_lat, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) AS BIGINT) AS n_invalid
FROM shapes GROUP BY feed_id
UNION ALL
SELECT feed_id, 'shapes' AS table_name, 'shape_pt_lon' AS column_name, 'double' AS spark_type,
       CAST(count(*) FILTER (WHERE (shape_pt_lon IS NOT NULL AND trim(shape_pt_lon, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) AS BIGINT) AS n_values,
       CAST(count(*) FILTER (WHERE (shape_pt_lon IS NOT NULL AND trim(shape_pt_lon, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') AND NOT coalesce(regexp_full_match(trim(shape_pt_lon, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(shape_pt_lon, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) AS BIGINT) AS n_invalid
FROM shapes GROUP BY feed_id
UNION ALL
SELECT feed_id, 'fare_attributes' AS table_name, 'price' AS column_name, 'double' AS spark_type,
       CAST(count(*) FILTER (WHERE (price IS NOT NULL AND trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) AS BIGINT) AS n_values,
       CAST(count(*) FILTER (WHERE (price IS NOT NULL AND trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') AND NOT coalesce(regexp_full_match(trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) AS BIGINT) AS n_invalid
FROM fare_attributes GROUP BY feed_id
UNION ALL
SELECT feed_id, 'calendar' AS table_name, 'start_date' AS column_name, 'date' AS spark_type,
       CAST(count(*) FILTER (WHERE (start_date IS NOT NULL AND trim(start_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) AS BIGINT) AS n_values,
       CAST(count(*) FILTER (WHERE (start_date IS NOT NULL AND trim(start_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') AND NOT (regexp_full_match(trim(start_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{8}') AND try_strptime(trim(start_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '%Y%m%d') IS NOT NULL)) AS BIGINT) AS n_invalid
FROM calendar GROUP BY feed_id
UNION ALL
SELECT feed_id, 'calendar' AS table_name, 'end_date' AS column_name, 'date' AS spark_type,
       CAST(count(*) FILTER (WHERE (end_date IS NOT NULL AND trim(end_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) AS BIGINT) AS n_values,
       CAST(count(*) FILTER (WHERE (end_date IS NOT NULL AND trim(end_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') AND NOT (regexp_full_match(trim(end_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{8}') AND try_strptime(trim(end_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '%Y%m%d') IS NOT NULL)) AS BIGINT) AS n_invalid
FROM calendar GROUP BY feed_id
UNION ALL
SELECT feed_id, 'calendar_dates' AS table_name, 'date' AS column_name, 'date' AS spark_type,
       CAST(count(*) FILTER (WHERE (date IS NOT NULL AND trim(date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')) AS BIGINT) AS n_values,
       CAST(count(*) FILTER (WHERE (date IS NOT NULL AND trim(date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') AND NOT (regexp_full_match(trim(date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{8}') AND try_strptime(trim(date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '%Y%m%d') IS NOT NULL)) AS BIGINT) AS n_invalid
FROM calendar_dates GROUP BY feed_id
