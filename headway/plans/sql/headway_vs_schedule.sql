-- Time to the next bus, scheduled and observed, per service, stop and hour of departure.
WITH departs AS (SELECT feed_version, trip_id, stop_id, min(dep_s) AS s FROM {{_calls}} c WHERE dep_s IS NOT NULL GROUP BY 1, 2, 3),
services AS (SELECT * FROM {{_services}} x),
scheduled AS (
  SELECT *, lead(s) OVER (PARTITION BY feed_version, route_id, direction_id, service_id, stop_id ORDER BY s) - s AS h
  FROM departs JOIN services USING (feed_version, trip_id)
),
passes AS (
  SELECT service_date, feed_version, vehicle_id, trip_id, stop_id, min(dt_colc) AS ts FROM {{_run_rows}} r GROUP BY ALL
),
observed AS (
  SELECT *, epoch(lead(ts) OVER (PARTITION BY service_date, feed_version, route_id, direction_id, service_id, stop_id ORDER BY ts, s)) - epoch(ts) AS h
  FROM passes JOIN departs USING (feed_version, trip_id, stop_id) JOIN services USING (feed_version, trip_id)
),
both_kinds AS (
  SELECT feed_version, route_id, direction_id, service_id, stop_id, s, h AS planned, NULL AS seen, 1 AS d, 0 AS p FROM scheduled
  UNION ALL SELECT feed_version, route_id, direction_id, service_id, stop_id, s, NULL, h, 0, 1 FROM observed
)
SELECT feed_version, route_id, direction_id, service_id, stop_id, CAST(floor(s / 3600) AS INTEGER) AS dep_hour,
       sum(d)::BIGINT AS n_departures, sum(p)::BIGINT AS n_passes, avg(planned) AS avg_scheduled_s, avg(seen) AS avg_observed_s
FROM both_kinds GROUP BY 1, 2, 3, 4, 5, 6
