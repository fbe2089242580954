-- Per day and stop of matched silver rows: rows received and distinct (vehicle, trip) visits.
SELECT obs_date, stop_id, min(stop_name) AS stop_name, count(*) AS n_rows,
       count(DISTINCT {'v': vehicle_id, 't': trip_trip_id}) AS n_visits
FROM {{silver_positions}} s
WHERE stop_sequence IS NOT NULL
GROUP BY obs_date, stop_id
