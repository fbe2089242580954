-- Mean scheduled trip length and time per version, route and direction.
WITH c AS (
  SELECT feed_version, trip_id, stop_sequence, regexp_replace(stop_id, '^0+', '') AS stop_id,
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
s AS (
  SELECT feed_version, stop_id, stop_lat, stop_lon FROM (
    SELECT feed_version, regexp_replace(stop_id, '^0+', '') AS stop_id, stop_lat, stop_lon, row_number() OVER (
      PARTITION BY feed_version, regexp_replace(stop_id, '^0+', '')
      ORDER BY stop_id <> regexp_replace(stop_id, '^0+', ''), stop_id, stop_lat NULLS FIRST, stop_lon NULLS FIRST) AS n
    FROM stops) WHERE n = 1
),
j AS (SELECT c.*, s.stop_lat, s.stop_lon FROM c LEFT JOIN s ON c.stop_id = s.stop_id AND c.feed_version = s.feed_version),
n AS (
  SELECT *, lead(stop_lat) OVER w AS nlat, lead(stop_lon) OVER w AS nlon, lead(arr_s) OVER w AS narr,
         lead(stop_sequence) OVER w AS nseq
  FROM j WINDOW w AS (PARTITION BY feed_version, trip_id ORDER BY stop_sequence, stop_id, arr_s, dep_s, stop_lat, stop_lon)
),
h AS (
  SELECT *, pow(sin(radians(nlat - stop_lat) / 2), 2)
            + cos(radians(stop_lat)) * cos(radians(nlat)) * pow(sin(radians(nlon - stop_lon) / 2), 2) AS a0
  FROM n
),
legs AS (
  SELECT feed_version, trip_id,
         CASE WHEN nseq IS NULL THEN 0.0
              ELSE coalesce(2 * 6371 * atan2(sqrt(CASE WHEN a0 > 1 THEN 1.0 ELSE a0 END), sqrt(1 - CASE WHEN a0 > 1 THEN 1.0 ELSE a0 END)), 0.0) END AS km,
         dep_s - arr_s AS idle, CASE WHEN nseq IS NULL THEN arr_s - dep_s ELSE narr - dep_s END AS trvl,
         arr_s IS NULL OR dep_s IS NULL AS untimed
  FROM h
),
t AS (
  SELECT feed_version, trip_id, sum(km) AS km,
         CASE WHEN bool_or(untimed) THEN NULL ELSE sum(idle) + sum(trvl) END AS trip_s
  FROM legs GROUP BY feed_version, trip_id
)
SELECT t.feed_version, r.route_id, r.direction_id, count(*) AS n_trips, avg(t.km) AS avg_dist_km,
       avg(t.trip_s) AS avg_trip_time_s
FROM t JOIN trips r ON r.feed_version = t.feed_version AND r.trip_id = t.trip_id
GROUP BY t.feed_version, r.route_id, r.direction_id
