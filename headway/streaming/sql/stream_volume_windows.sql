-- Five-minute report and vehicle counts per trimmed route, bad clocks excluded.
WITH b AS (
  SELECT *, CAST(timezone('America/Toronto', dt_colc) AS DATE) AS event_date FROM position_reports
)
SELECT time_bucket(INTERVAL 5 MINUTE, dt_colc) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, dt_colc) + INTERVAL 5 MINUTE AS window_end,
       regexp_replace(trip_route_id, '^\s+|\s+$', '', 'g') AS route_id,
       count(*) AS n_reports, count(DISTINCT vehicle_id) AS n_vehicles
FROM b
WHERE NOT coalesce(event_date > obs_date OR event_date < obs_date - INTERVAL 7 DAY, false)
GROUP BY 1, 2, 3
