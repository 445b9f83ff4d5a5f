-- Per feed and table: all rows and distinct rows.
SELECT a.feed_id, 'agency' AS table_name, CAST(a.n AS BIGINT) AS n_rows, CAST(b.n AS BIGINT) AS n_distinct
FROM (SELECT feed_id, count(*) AS n FROM agency GROUP BY feed_id) a
JOIN (SELECT feed_id, count(*) AS n FROM (SELECT DISTINCT * FROM agency) GROUP BY feed_id) b USING (feed_id)
UNION ALL
SELECT a.feed_id, 'routes' AS table_name, CAST(a.n AS BIGINT) AS n_rows, CAST(b.n AS BIGINT) AS n_distinct
FROM (SELECT feed_id, count(*) AS n FROM routes GROUP BY feed_id) a
JOIN (SELECT feed_id, count(*) AS n FROM (SELECT DISTINCT * FROM routes) GROUP BY feed_id) b USING (feed_id)
UNION ALL
SELECT a.feed_id, 'trips' AS table_name, CAST(a.n AS BIGINT) AS n_rows, CAST(b.n AS BIGINT) AS n_distinct
FROM (SELECT feed_id, count(*) AS n FROM trips GROUP BY feed_id) a
JOIN (SELECT feed_id, count(*) AS n FROM (SELECT DISTINCT * FROM trips) GROUP BY feed_id) b USING (feed_id)
UNION ALL
SELECT a.feed_id, 'stop_times' AS table_name, CAST(a.n AS BIGINT) AS n_rows, CAST(b.n AS BIGINT) AS n_distinct
FROM (SELECT feed_id, count(*) AS n FROM stop_times GROUP BY feed_id) a
JOIN (SELECT feed_id, count(*) AS n FROM (SELECT DISTINCT * FROM stop_times) GROUP BY feed_id) b USING (feed_id)
UNION ALL
SELECT a.feed_id, 'stops' AS table_name, CAST(a.n AS BIGINT) AS n_rows, CAST(b.n AS BIGINT) AS n_distinct
FROM (SELECT feed_id, count(*) AS n FROM stops GROUP BY feed_id) a
JOIN (SELECT feed_id, count(*) AS n FROM (SELECT DISTINCT * FROM stops) GROUP BY feed_id) b USING (feed_id)
UNION ALL
SELECT a.feed_id, 'shapes' AS table_name, CAST(a.n AS BIGINT) AS n_rows, CAST(b.n AS BIGINT) AS n_distinct
FROM (SELECT feed_id, count(*) AS n FROM shapes GROUP BY feed_id) a
JOIN (SELECT feed_id, count(*) AS n FROM (SELECT DISTINCT * FROM shapes) GROUP BY feed_id) b USING (feed_id)
UNION ALL
SELECT a.feed_id, 'calendar' AS table_name, CAST(a.n AS BIGINT) AS n_rows, CAST(b.n AS BIGINT) AS n_distinct
FROM (SELECT feed_id, count(*) AS n FROM calendar GROUP BY feed_id) a
JOIN (SELECT feed_id, count(*) AS n FROM (SELECT DISTINCT * FROM calendar) GROUP BY feed_id) b USING (feed_id)
UNION ALL
SELECT a.feed_id, 'calendar_dates' AS table_name, CAST(a.n AS BIGINT) AS n_rows, CAST(b.n AS BIGINT) AS n_distinct
FROM (SELECT feed_id, count(*) AS n FROM calendar_dates GROUP BY feed_id) a
JOIN (SELECT feed_id, count(*) AS n FROM (SELECT DISTINCT * FROM calendar_dates) GROUP BY feed_id) b USING (feed_id)
UNION ALL
SELECT a.feed_id, 'fare_attributes' AS table_name, CAST(a.n AS BIGINT) AS n_rows, CAST(b.n AS BIGINT) AS n_distinct
FROM (SELECT feed_id, count(*) AS n FROM fare_attributes GROUP BY feed_id) a
JOIN (SELECT feed_id, count(*) AS n FROM (SELECT DISTINCT * FROM fare_attributes) GROUP BY feed_id) b USING (feed_id)
UNION ALL
SELECT a.feed_id, 'fare_rules' AS table_name, CAST(a.n AS BIGINT) AS n_rows, CAST(b.n AS BIGINT) AS n_distinct
FROM (SELECT feed_id, count(*) AS n FROM fare_rules GROUP BY feed_id) a
JOIN (SELECT feed_id, count(*) AS n FROM (SELECT DISTINCT * FROM fare_rules) GROUP BY feed_id) b USING (feed_id)
