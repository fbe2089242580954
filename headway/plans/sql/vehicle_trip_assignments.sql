-- Trips each vehicle served per local day from valid reports (repeats kept).
WITH c AS (
  SELECT CAST(timezone('America/Toronto', dt_colc) AS DATE) AS day, vehicle_id, dt_colc,
         regexp_replace(regexp_replace(regexp_replace(trip_trip_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS trip_n,
         regexp_replace(trip_route_id, '^\s+|\s+$', '', 'g') AS route_t
  FROM position_reports
  WHERE position_speed BETWEEN 0 AND 120 AND position_bearing BETWEEN 0 AND 360
    AND round_even(position_latitude * 100000, 0) / 100000 BETWEEN 43.5 AND 44.0
    AND round_even(position_longitude * 100000, 0) / 100000 BETWEEN -80.0 AND -79.4
)
SELECT day AS obs_date, vehicle_id, trip_n AS trip_id, min(route_t) AS route_id, min(dt_colc) AS first_ts,
       max(dt_colc) AS last_ts, count(*) AS n_reports
FROM c WHERE vehicle_id IS NOT NULL AND trip_n IS NOT NULL GROUP BY 1, 2, 3
