-- Trips of running services that no plausible report names on the service day.
WITH usable AS (
  SELECT DISTINCT dt_colc, regexp_replace(regexp_replace(regexp_replace(trip_trip_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS trip_id
  FROM run_reports
  WHERE trip_trip_id IS NOT NULL AND CAST(timezone('America/Toronto', dt_colc) AS DATE) BETWEEN obs_date - 7 AND obs_date
),
seen AS (SELECT DISTINCT service_date, feed_version, trip_id FROM usable JOIN {{_service_days}} s USING (dt_colc, trip_id)),
services AS (SELECT DISTINCT feed_version, trip_id, service_id, route_id FROM {{_services}} x),
running AS (SELECT DISTINCT service_date, feed_version, service_id FROM seen JOIN services USING (feed_version, trip_id)),
departs AS (SELECT feed_version, trip_id, min(dep_s) AS s FROM {{_calls}} c WHERE dep_s IS NOT NULL GROUP BY 1, 2)
SELECT service_date, service_id, route_id, trip_id,
       to_timestamp(epoch(timezone('America/Toronto', service_date + INTERVAL 12 HOUR)) - 43200 + s) AS first_departure
FROM running JOIN services USING (feed_version, service_id) JOIN departs USING (feed_version, trip_id)
WHERE (service_date, trip_id) NOT IN (SELECT (service_date, trip_id) FROM seen)
