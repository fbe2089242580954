-- Clean reports with vehicle, trip and stop, placed in their runs.
WITH clean AS (
  SELECT DISTINCT dt_colc, vehicle_id,
         regexp_replace(regexp_replace(regexp_replace(trip_trip_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS trip_id,
         regexp_replace(regexp_replace(regexp_replace(stop_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS stop_id,
         coalesce(upper(trim(current_status)) IN ('1', 'STOPPED_AT'), false) AS standing
  FROM run_reports
  WHERE position_speed BETWEEN 0 AND 120 AND position_bearing BETWEEN 0 AND 360
    AND round_even(position_latitude * 100000, 0) / 100000 BETWEEN 43.5 AND 44.0
    AND round_even(position_longitude * 100000, 0) / 100000 BETWEEN -80.0 AND -79.4
    AND vehicle_id IS NOT NULL AND trip_trip_id IS NOT NULL AND stop_id IS NOT NULL
)
SELECT clean.*, service_date, feed_version FROM clean JOIN {{_service_days}} s USING (dt_colc, trip_id)
