-- Per trip of the feed_info version: distance, dwell, travel and trip time, average speeds.
WITH v AS (SELECT feed_version FROM feed_info ORDER BY CAST(feed_version AS BIGINT) DESC LIMIT 1),
c AS (
  SELECT trip_id, stop_sequence, regexp_replace(stop_id, '^0+', '') AS stop_id,
         CASE WHEN regexp_full_match(trim(arrival_time), '(\d+):([0-5]\d):([0-5]\d)') THEN
           CAST(regexp_extract(trim(arrival_time), '^(\d+)', 1) AS BIGINT) * 3600
           + CAST(regexp_extract(trim(arrival_time), ':(\d\d):', 1) AS BIGINT) * 60
           + CAST(regexp_extract(trim(arrival_time), ':(\d\d)$', 1) AS BIGINT) END AS arr_s,
         CASE WHEN regexp_full_match(trim(departure_time), '(\d+):([0-5]\d):([0-5]\d)') THEN
           CAST(regexp_extract(trim(departure_time), '^(\d+)', 1) AS BIGINT) * 3600
           + CAST(regexp_extract(trim(departure_time), ':(\d\d):', 1) AS BIGINT) * 60
           + CAST(regexp_extract(trim(departure_time), ':(\d\d)$', 1) AS BIGINT) END AS dep_s
  FROM stop_times WHERE feed_version = (SELECT feed_version FROM v)
),
s AS (
  SELECT stop_id, stop_lat, stop_lon FROM (
    SELECT regexp_replace(stop_id, '^0+', '') AS stop_id, stop_lat, stop_lon, row_number() OVER (
      PARTITION BY regexp_replace(stop_id, '^0+', '')
      ORDER BY stop_id <> regexp_replace(stop_id, '^0+', ''), stop_id, stop_lat NULLS FIRST, stop_lon NULLS FIRST) AS n
    FROM stops WHERE feed_version = (SELECT feed_version FROM v)) WHERE n = 1
),
j AS (SELECT c.*, s.stop_lat, s.stop_lon FROM c LEFT JOIN s ON c.stop_id = s.stop_id),
n AS (
  SELECT *, lead(stop_lat) OVER w AS nlat, lead(stop_lon) OVER w AS nlon, lead(arr_s) OVER w AS narr,
         lead(stop_sequence) OVER w AS nseq
  FROM j WINDOW w AS (PARTITION BY trip_id ORDER BY stop_sequence, stop_id, arr_s, dep_s, stop_lat, stop_lon)
),
h AS (
  SELECT *, pow(sin(radians(nlat - stop_lat) / 2), 2)
            + cos(radians(stop_lat)) * cos(radians(nlat)) * pow(sin(radians(nlon - stop_lon) / 2), 2) AS a0
  FROM n
),
h1 AS (SELECT *, CASE WHEN a0 > 1 THEN 1.0 ELSE a0 END AS a FROM h),
legs AS (
  SELECT trip_id,
         CASE WHEN nseq IS NULL THEN 0.0 ELSE coalesce(2 * 6371 * atan2(sqrt(a), sqrt(1 - a)), 0.0) END AS km,
         dep_s - arr_s AS idle, CASE WHEN nseq IS NULL THEN arr_s - dep_s ELSE narr - dep_s END AS trvl,
         arr_s IS NULL OR dep_s IS NULL AS untimed
  FROM h1
),
t AS (
  SELECT trip_id, sum(km) AS km,
         CASE WHEN bool_or(untimed) THEN NULL ELSE sum(idle) END AS idle,
         CASE WHEN bool_or(untimed) THEN NULL ELSE sum(trvl) END AS trvl
  FROM legs GROUP BY trip_id
)
SELECT trip_id, (SELECT feed_version FROM v) AS feed_version,
       round_even(km * 100, 0) / 100 AS tot_dist,
       CAST(idle AS BIGINT) AS tot_idle_time, CAST(trvl AS BIGINT) AS tot_trvl_time, CAST(idle + trvl AS BIGINT) AS tot_trip_time,
       round_even(CASE WHEN idle + trvl <> 0 THEN km / ((idle + trvl) / 3600.0) END * 100, 0) / 100 AS avg_trip_speed,
       round_even(CASE WHEN trvl <> 0 THEN km / (trvl / 3600.0) END * 100, 0) / 100 AS avg_trvl_speed
FROM t
