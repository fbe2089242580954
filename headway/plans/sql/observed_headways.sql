-- Seconds between consecutive vehicle-trip passes at a stop, per route, stop and local hour.
WITH s AS (
  SELECT obs_date, regexp_replace(trip_route_id, '^\s+|\s+$', '', 'g') AS route_id, stop_id, vehicle_id, trip_trip_id,
         min(batch_timestamp) AS ts
  FROM {{silver_positions}} x
  WHERE stop_sequence IS NOT NULL AND vehicle_id IS NOT NULL AND trip_route_id IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5
),
h AS (
  SELECT route_id, stop_id, ts,
         CAST(epoch(ts) - epoch(lag(ts) OVER (PARTITION BY obs_date, route_id, stop_id ORDER BY ts, vehicle_id, trip_trip_id)) AS BIGINT) AS hw
  FROM s
)
SELECT route_id, stop_id, CAST(hour(timezone('America/Toronto', ts)) AS INTEGER) AS hour_of_day, count(*) AS n_headways,
       avg(hw) AS avg_headway_s, min(hw) AS min_headway_s, max(hw) AS max_headway_s,
       CASE WHEN avg(hw) <> 0 THEN stddev_pop(hw) / avg(hw) END AS cv_headway
FROM h WHERE hw IS NOT NULL
GROUP BY 1, 2, 3
