-- Per vehicle and local day: first and last clean report, reports, trips and routes.
WITH d AS (SELECT DISTINCT * FROM position_reports),
c AS (
  SELECT *, CAST(timezone('America/Toronto', dt_colc) AS DATE) AS day
  FROM d
  WHERE position_speed BETWEEN 0 AND 120 AND position_bearing BETWEEN 0 AND 360
    AND round_even(position_latitude * 100000, 0) / 100000 BETWEEN 43.5 AND 44.0
    AND round_even(position_longitude * 100000, 0) / 100000 BETWEEN -80.0 AND -79.4
    AND vehicle_id IS NOT NULL
)
SELECT day AS obs_date, vehicle_id, min(dt_colc) AS first_ts, max(dt_colc) AS last_ts, count(*) AS n_reports,
       count(DISTINCT regexp_replace(regexp_replace(regexp_replace(trip_trip_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1')) AS n_trips,
       count(DISTINCT regexp_replace(trip_route_id, '^\s+|\s+$', '', 'g')) AS n_routes,
       (epoch_us(max(dt_colc)) - epoch_us(min(dt_colc))) / 60e6 AS span_minutes
FROM c
GROUP BY 1, 2
