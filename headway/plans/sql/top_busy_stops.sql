-- The twenty stops with most distinct (day, vehicle, trip) visits; ties by stop id.
WITH p AS (
  SELECT stop_id, min(stop_name) AS stop_name,
         count(DISTINCT {'d': obs_date, 'v': vehicle_id, 't': trip_trip_id}) AS n_visits
  FROM {{silver_positions}} s
  WHERE stop_sequence IS NOT NULL
  GROUP BY stop_id
),
r AS (SELECT CAST(row_number() OVER (ORDER BY n_visits DESC, stop_id) AS INTEGER) AS rnk, * FROM p)
SELECT rnk AS rank, stop_id, stop_name, n_visits FROM r WHERE rnk <= 20
