-- Each vehicle's newest valid report not stamped after its storage day.
WITH v AS (
  SELECT *, row_number() OVER (
           PARTITION BY vehicle_id
           ORDER BY timestamp DESC, u_id ASC NULLS LAST, position_latitude ASC NULLS LAST, position_longitude ASC NULLS LAST
         ) AS rk
  FROM position_reports
  WHERE position_speed BETWEEN 0 AND 120 AND position_bearing BETWEEN 0 AND 360
    AND round_even(position_latitude * 100000, 0) / 100000 BETWEEN 43.5 AND 44.0
    AND round_even(position_longitude * 100000, 0) / 100000 BETWEEN -80.0 AND -79.4
    AND vehicle_id IS NOT NULL
    AND CAST(timezone('America/Toronto', dt_colc) AS DATE) <= obs_date
)
SELECT vehicle_id, timestamp, dt_colc, regexp_replace(trip_route_id, '^\s+|\s+$', '', 'g') AS route_id,
       regexp_replace(regexp_replace(regexp_replace(trip_trip_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS trip_id,
       regexp_replace(regexp_replace(regexp_replace(stop_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS stop_id,
       position_latitude, position_longitude, position_speed, u_id
FROM v WHERE rk = 1
