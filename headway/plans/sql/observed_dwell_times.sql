-- Runs of consecutive stopped reports at one stop per vehicle, summarised per route and stop.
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
  SELECT *, CASE WHEN upper(regexp_replace(current_status, '^\s+|\s+$', '', 'g')) IN ('1', 'STOPPED_AT') THEN stop_n END AS state
  FROM c WHERE vehicle_id IS NOT NULL AND stop_id IS NOT NULL
),
w AS (
  SELECT *, lag(state) OVER x AS prev_state, timestamp - lag(timestamp) OVER x AS gap,
         row_number() OVER x AS rn
  FROM o
  WINDOW x AS (PARTITION BY vehicle_id ORDER BY timestamp, u_id NULLS FIRST, id NULLS FIRST, trip_trip_id NULLS FIRST,
               trip_schedule_relationship NULLS FIRST, trip_route_id NULLS FIRST, position_latitude NULLS FIRST,
               position_longitude NULLS FIRST, position_bearing NULLS FIRST, position_speed NULLS FIRST,
               current_status NULLS FIRST, stop_id NULLS FIRST, vehicle_label NULLS FIRST, obs_date NULLS FIRST)
),
r AS (
  SELECT *, sum(CASE WHEN state IS NOT DISTINCT FROM prev_state AND gap <= 300 THEN 0 ELSE 1 END)
              OVER (PARTITION BY vehicle_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS run
  FROM w
),
runs AS (
  SELECT vehicle_id, run, any_value(state) AS stop_id, arg_min_null(route_t, rn) AS route_id, max(timestamp) - min(timestamp) AS dwell_s
  FROM r GROUP BY vehicle_id, run HAVING any_value(state) IS NOT NULL
)
SELECT route_id, stop_id, count(*) AS n_dwells, avg(dwell_s) AS avg_dwell_s, max(dwell_s) AS max_dwell_s
FROM runs GROUP BY route_id, stop_id
