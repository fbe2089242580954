-- Daily observed service per route from clean reports (distinct rows, validated).
WITH d AS (SELECT DISTINCT * FROM position_reports),
c AS (
  SELECT *, CAST(timezone('America/Toronto', dt_colc) AS DATE) AS day
  FROM d
  WHERE position_speed BETWEEN 0 AND 120 AND position_bearing BETWEEN 0 AND 360
    AND round_even(position_latitude * 100000, 0) / 100000 BETWEEN 43.5 AND 44.0
    AND round_even(position_longitude * 100000, 0) / 100000 BETWEEN -80.0 AND -79.4
)
SELECT day AS obs_date,
       regexp_replace(trip_route_id, '^\s+|\s+$', '', 'g') AS route_id,
       count(*) AS n_reports,
       count(DISTINCT vehicle_id) AS n_vehicles,
       count(DISTINCT regexp_replace(regexp_replace(regexp_replace(trip_trip_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1')) AS n_trips,
       avg(position_speed) AS avg_speed,
       max(position_speed) AS max_speed
FROM c
GROUP BY 1, 2
