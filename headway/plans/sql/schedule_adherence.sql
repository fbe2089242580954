-- Delay of each vehicle trip's first sighting at a stop call against the scheduled arrival.
WITH o AS (
  SELECT obs_date, vehicle_id, trip_trip_id, stop_sequence, min(batch_timestamp) AS observed_ts
  FROM {{silver_positions}} s
  WHERE stop_sequence IS NOT NULL AND vehicle_id IS NOT NULL
  GROUP BY obs_date, vehicle_id, trip_trip_id, stop_sequence
),
v AS (
  SELECT arg_max(feed_version, TRY_CAST(feed_version AS BIGINT)) AS feed_version
  FROM (SELECT feed_version FROM trips UNION ALL SELECT feed_version FROM stops UNION ALL SELECT feed_version FROM stop_times)
),
c0 AS (
  SELECT regexp_replace(regexp_replace(regexp_replace(trip_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS trip_n,
         stop_sequence,
         CASE WHEN regexp_full_match(trim(arrival_time), '(\d+):([0-5]\d):([0-5]\d)') THEN
           CAST(regexp_extract(trim(arrival_time), '^(\d+)', 1) AS BIGINT) * 3600
           + CAST(regexp_extract(trim(arrival_time), ':(\d\d):', 1) AS BIGINT) * 60
           + CAST(regexp_extract(trim(arrival_time), ':(\d\d)$', 1) AS BIGINT) END AS arr_s
  FROM stop_times WHERE feed_version = (SELECT feed_version FROM v)
),
c AS (SELECT trip_n, stop_sequence, min(arr_s) AS arr_s FROM c0 GROUP BY trip_n, stop_sequence),
j AS (
  SELECT o.*, CAST(floor(epoch(o.observed_ts)) AS BIGINT) AS obs_s,
         CAST(epoch(timezone('America/Toronto', o.obs_date + INTERVAL 12 HOUR)) AS BIGINT) - 43200 + c.arr_s AS s0,
         CAST(epoch(timezone('America/Toronto', (o.obs_date - 1) + INTERVAL 12 HOUR)) AS BIGINT) - 43200 + c.arr_s AS s1
  FROM o JOIN c ON o.trip_trip_id = c.trip_n AND o.stop_sequence = c.stop_sequence
  WHERE c.arr_s IS NOT NULL
),
d AS (SELECT *, CASE WHEN abs(obs_s - s1) < abs(obs_s - s0) THEN s1 ELSE s0 END AS sched_s FROM j)
SELECT obs_date, vehicle_id, trip_trip_id AS trip_id, stop_sequence, observed_ts, to_timestamp(sched_s) AS scheduled_ts,
       obs_s - sched_s AS delay_s
FROM d
