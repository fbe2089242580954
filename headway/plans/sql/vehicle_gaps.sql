-- Silences over five minutes between consecutive distinct report times of a vehicle-day.
WITH d AS (SELECT DISTINCT * FROM position_reports),
c AS (
  SELECT DISTINCT CAST(timezone('America/Toronto', dt_colc) AS DATE) AS day, vehicle_id, dt_colc
  FROM d
  WHERE position_speed BETWEEN 0 AND 120 AND position_bearing BETWEEN 0 AND 360
    AND round_even(position_latitude * 100000, 0) / 100000 BETWEEN 43.5 AND 44.0
    AND round_even(position_longitude * 100000, 0) / 100000 BETWEEN -80.0 AND -79.4
    AND vehicle_id IS NOT NULL
),
n AS (SELECT *, lead(dt_colc) OVER (PARTITION BY day, vehicle_id ORDER BY dt_colc) AS nxt FROM c)
SELECT day AS obs_date, vehicle_id, dt_colc AS gap_start, nxt AS gap_end, epoch(nxt)::BIGINT - epoch(dt_colc)::BIGINT AS gap_s
FROM n
WHERE epoch(nxt) - epoch(dt_colc) > 300
