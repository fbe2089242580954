-- Each vehicle's latest trip, the furthest timed call it has reached, and how late it was there.
WITH run_reports AS (
  SELECT * FROM main.run_reports WHERE CAST(timezone('America/Toronto', dt_colc) AS DATE) <= obs_date
),
latest AS (
  SELECT vehicle_id, service_date, trip_id, dt_colc AS last_report_ts FROM {{_run_rows}} r
  QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY dt_colc DESC, service_date DESC, trip_id) = 1
),
due AS (SELECT feed_version, trip_id, stop_sequence, stop_id, min(arr_s) AS arr_s FROM {{_calls}} c WHERE arr_s IS NOT NULL GROUP BY 1, 2, 3, 4),
reached AS (
  SELECT b.*, arr_s FROM {{_arrival_bounds}} b JOIN due USING (feed_version, trip_id, stop_sequence, stop_id)
  WHERE not_after IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY service_date, vehicle_id, trip_id ORDER BY stop_sequence DESC) = 1
)
SELECT latest.vehicle_id, latest.service_date, latest.trip_id, last_report_ts, stop_sequence, stop_id, not_after AS reached_ts,
       CAST(floor(epoch(not_after)) - (epoch(timezone('America/Toronto', latest.service_date + INTERVAL 12 HOUR)) - 43200 + arr_s) AS BIGINT) AS delay_s
FROM latest LEFT JOIN reached USING (service_date, vehicle_id, trip_id)
