-- Per version, route and service: trips, first departure and last arrival in seconds.
WITH c AS (
  SELECT feed_version, trip_id, stop_sequence,
         CASE WHEN regexp_full_match(trim(arrival_time), '(\d+):([0-5]\d):([0-5]\d)') THEN
           CAST(regexp_extract(trim(arrival_time), '^(\d+)', 1) AS BIGINT) * 3600
           + CAST(regexp_extract(trim(arrival_time), ':(\d\d):', 1) AS BIGINT) * 60
           + CAST(regexp_extract(trim(arrival_time), ':(\d\d)$', 1) AS BIGINT) END AS arr_s,
         CASE WHEN regexp_full_match(trim(departure_time), '(\d+):([0-5]\d):([0-5]\d)') THEN
           CAST(regexp_extract(trim(departure_time), '^(\d+)', 1) AS BIGINT) * 3600
           + CAST(regexp_extract(trim(departure_time), ':(\d\d):', 1) AS BIGINT) * 60
           + CAST(regexp_extract(trim(departure_time), ':(\d\d)$', 1) AS BIGINT) END AS dep_s
  FROM stop_times
),
p AS (
  SELECT DISTINCT feed_version, trip_id,
         first_value(dep_s) OVER (PARTITION BY feed_version, trip_id ORDER BY stop_sequence, dep_s NULLS LAST) AS start_s,
         first_value(arr_s) OVER (PARTITION BY feed_version, trip_id ORDER BY stop_sequence DESC, arr_s DESC NULLS LAST) AS end_s
  FROM c
)
SELECT t.feed_version, t.route_id, t.service_id, count(DISTINCT t.trip_id) AS n_trips,
       min(p.start_s) AS first_departure_s, max(p.end_s) AS last_arrival_s
FROM trips t JOIN p ON t.feed_version = p.feed_version AND t.trip_id = p.trip_id
GROUP BY 1, 2, 3
