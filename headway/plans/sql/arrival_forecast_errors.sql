-- Errors of forecasts that add the delay at one call to the timetable of later calls.
WITH due AS (SELECT feed_version, trip_id, stop_sequence, min(arr_s) AS arr_s FROM {{_calls}} c GROUP BY 1, 2, 3),
firsts AS (SELECT feed_version, trip_id, min(stop_sequence) AS first_seq FROM due GROUP BY 1, 2),
known AS MATERIALIZED (
  SELECT b.*, arr_s, first_seq FROM {{_arrival_bounds}} b JOIN due USING (feed_version, trip_id, stop_sequence)
  JOIN firsts USING (feed_version, trip_id) WHERE not_after IS NOT NULL AND arr_s IS NOT NULL
),
routes AS (
  SELECT DISTINCT feed_version, regexp_replace(route_id, '^\s+|\s+$', '', 'g') AS route_id,
         regexp_replace(regexp_replace(regexp_replace(trip_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS trip_id
  FROM trips
),
pairs AS (
  SELECT route_id, j.arr_s - i.arr_s AS ahead, epoch(j.not_after) - epoch(i.not_after) - (j.arr_s - i.arr_s) AS error
  FROM known i JOIN known j USING (service_date, feed_version, vehicle_id, trip_id) JOIN routes USING (feed_version, trip_id)
  WHERE i.stop_sequence > i.first_seq AND j.stop_sequence > i.stop_sequence AND j.not_after > i.not_after AND j.arr_s >= i.arr_s
)
SELECT route_id, CAST(5 * floor(ahead / 300) AS INTEGER) AS minutes_ahead, count(*) AS n_forecasts, avg(error) AS avg_error_s,
       avg(abs(error)) AS avg_abs_error_s
FROM pairs GROUP BY 1, 2
