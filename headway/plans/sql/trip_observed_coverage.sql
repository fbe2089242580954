-- Per day and observed trip: distinct stop calls seen against calls listed in the route key.
WITH o AS (
  SELECT obs_date, trip_trip_id AS trip_id, count(DISTINCT vehicle_id) AS n_vehicles,
         count(DISTINCT stop_sequence) AS observed_stops
  FROM {{silver_positions}} s
  WHERE stop_sequence IS NOT NULL
  GROUP BY obs_date, trip_trip_id
),
k AS (
  SELECT regexp_replace(regexp_replace(regexp_replace(trip_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS trip_id,
         count(*) AS scheduled_stops
  FROM {{build_route_key}} r
  WHERE stop_sequence IS NOT NULL
  GROUP BY 1
)
SELECT o.obs_date, o.trip_id, o.n_vehicles, o.observed_stops, k.scheduled_stops,
       o.observed_stops / k.scheduled_stops AS coverage
FROM o LEFT JOIN k ON o.trip_id = k.trip_id
