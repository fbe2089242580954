-- Activity sessions per vehicle split by more than ten minutes of silence.
WITH d AS (SELECT DISTINCT * FROM position_reports),
c AS (
  SELECT *, CAST(timezone('America/Toronto', dt_colc) AS DATE) AS day,
         regexp_replace(regexp_replace(regexp_replace(trip_trip_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS trip_n,
         regexp_replace(regexp_replace(regexp_replace(stop_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS stop_n,
         regexp_replace(trip_route_id, '^\s+|\s+$', '', 'g') AS route_t
  FROM d
  WHERE position_speed BETWEEN 0 AND 120 AND position_bearing BETWEEN 0 AND 360
    AND round_even(position_latitude * 100000, 0) / 100000 BETWEEN 43.5 AND 44.0
    AND round_even(position_longitude * 100000, 0) / 100000 BETWEEN -80.0 AND -79.4
),
o AS (
  SELECT *, CASE WHEN epoch_us(dt_colc) - lag(epoch_us(dt_colc)) OVER (PARTITION BY vehicle_id ORDER BY dt_colc) <= 600000000
                 THEN 0 ELSE 1 END AS new_session
  FROM c WHERE vehicle_id IS NOT NULL
),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY vehicle_id ORDER BY dt_colc ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT vehicle_id, min(dt_colc) AS session_start, max(dt_colc) AS session_end, count(*) AS n_reports,
       count(DISTINCT trip_n) AS n_trips
FROM s GROUP BY vehicle_id, sid
