-- Earliest valid report per local day, vehicle, trip, rounded position, status and stop.
WITH r AS (
  SELECT CAST(timezone('America/Toronto', dt_colc) AS DATE) AS day, vehicle_id,
         regexp_replace(regexp_replace(regexp_replace(trip_trip_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS trip_n,
         round_even(position_latitude * 100000, 0) / 100000 AS lat_r,
         round_even(position_longitude * 100000, 0) / 100000 AS lon_r,
         current_status,
         regexp_replace(regexp_replace(regexp_replace(stop_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS stop_n,
         timestamp, position_speed, position_bearing
  FROM position_reports
)
SELECT day AS obs_date, vehicle_id, trip_n AS trip_id, lat_r AS position_latitude, lon_r AS position_longitude,
       current_status, stop_n AS stop_id, min(timestamp) AS first_timestamp, count(*) AS n_collapsed
FROM r
WHERE position_speed BETWEEN 0 AND 120 AND position_bearing BETWEEN 0 AND 360
  AND lat_r BETWEEN 43.5 AND 44.0 AND lon_r BETWEEN -80.0 AND -79.4
GROUP BY day, vehicle_id, trip_n, lat_r, lon_r, current_status, stop_n
