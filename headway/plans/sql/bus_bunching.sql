-- Earliest stopped report per day, vehicle, trip, route and stop; pairs within a minute.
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
ev AS (
  SELECT day, vehicle_id, trip_n, route_t, stop_n, min(dt_colc) AS ts FROM c
  WHERE upper(regexp_replace(current_status, '^\s+|\s+$', '', 'g')) IN ('1', 'STOPPED_AT')
    AND vehicle_id IS NOT NULL AND route_t IS NOT NULL AND stop_n IS NOT NULL
  GROUP BY ALL
)
SELECT a.day AS obs_date, a.route_t AS route_id, a.stop_n AS stop_id, a.vehicle_id AS vehicle_a, b.vehicle_id AS vehicle_b,
       a.ts AS ts_a, b.ts AS ts_b, CAST(abs(epoch(a.ts) - epoch(b.ts)) AS BIGINT) AS gap_s
FROM ev a JOIN ev b ON a.day = b.day AND a.route_t = b.route_t AND a.stop_n = b.stop_n
WHERE a.vehicle_id < b.vehicle_id AND abs(epoch(a.ts) - epoch(b.ts)) <= 60
