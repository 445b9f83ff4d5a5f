-- First and last service day per feed from weekly patterns and added days.
WITH w AS (
  SELECT feed_id, service_id,
         CASE WHEN regexp_full_match(trim(start_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{8}')
              THEN try_strptime(trim(start_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '%Y%m%d')::DATE END AS d1,
         CASE WHEN regexp_full_match(trim(end_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{8}')
              THEN try_strptime(trim(end_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '%Y%m%d')::DATE END AS d2,
         list_contains([trim(monday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        trim(tuesday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        trim(wednesday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        trim(thursday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        trim(friday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        trim(saturday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        trim(sunday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))], '1') AS runs
  FROM calendar
), usable AS (
  SELECT feed_id, service_id, d1, d2 FROM w WHERE runs AND d1 <= d2
), added AS (
  SELECT feed_id, service_id,
         CASE WHEN regexp_full_match(trim(date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{8}')
              THEN try_strptime(trim(date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '%Y%m%d')::DATE END AS d
  FROM calendar_dates
  WHERE trim(exception_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '1'
), days AS (
  SELECT feed_id, service_id, d1, d2 FROM usable
  UNION ALL
  SELECT feed_id, service_id, d, d FROM added WHERE d IS NOT NULL
), feeds AS (
  SELECT feed_id FROM calendar UNION SELECT feed_id FROM calendar_dates
)
SELECT f.feed_id, min(d.d1) AS first_service_date, max(d.d2) AS last_service_date,
       count(DISTINCT d.service_id) AS n_services
FROM feeds f LEFT JOIN days d ON d.feed_id = f.feed_id
GROUP BY f.feed_id
