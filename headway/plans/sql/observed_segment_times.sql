-- Observed seconds between a vehicle trip's first sightings at consecutive listed calls, per route and stop pair.
WITH a AS (
  SELECT obs_date, vehicle_id, trip_trip_id, stop_sequence,
         min({'t': batch_timestamp, 'r': trip_route_id, 's': stop_id}) AS f
  FROM {{silver_positions}} s
  WHERE stop_sequence IS NOT NULL AND vehicle_id IS NOT NULL
  GROUP BY obs_date, vehicle_id, trip_trip_id, stop_sequence
),
k AS (
  SELECT trip_n, stop_sequence, lead(stop_sequence) OVER (PARTITION BY trip_n ORDER BY stop_sequence) AS next_seq
  FROM (
    SELECT DISTINCT regexp_replace(regexp_replace(regexp_replace(trip_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS trip_n,
           stop_sequence
    FROM {{build_route_key}} r WHERE stop_sequence IS NOT NULL
  )
),
seg AS (
  SELECT a.f.r AS route_id, a.f.s AS from_stop_id, b.f.s AS to_stop_id,
         CAST(floor(epoch(b.f.t)) AS BIGINT) - CAST(floor(epoch(a.f.t)) AS BIGINT) AS secs
  FROM a
  JOIN k ON k.trip_n = a.trip_trip_id AND k.stop_sequence = a.stop_sequence
  JOIN a b ON b.obs_date = a.obs_date AND b.vehicle_id = a.vehicle_id AND b.trip_trip_id = a.trip_trip_id
          AND b.stop_sequence = k.next_seq
)
SELECT route_id, from_stop_id, to_stop_id, count(*) AS n_segments, avg(secs) AS avg_s, min(secs) AS min_s, max(secs) AS max_s
FROM seg WHERE secs >= 0
GROUP BY route_id, from_stop_id, to_stop_id
