-- Per event day: reports naming a trip unknown to the version in force, or a disagreeing route.
WITH fi AS (
  SELECT feed_version, TRY_CAST(strptime(trim(feed_start_date), '%Y%m%d') AS DATE) AS start_date
  FROM feed_info WHERE regexp_full_match(trim(feed_start_date), '\d{8}')
),
b AS (
  SELECT CAST(timezone('America/Toronto', dt_colc) AS DATE) AS event_date,
         regexp_replace(regexp_replace(regexp_replace(trip_trip_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS trip_n,
         regexp_replace(trip_route_id, '^\s+|\s+$', '', 'g') AS route_t
  FROM position_reports
),
bv AS (
  SELECT b.*, (SELECT arg_max(feed_version, CAST(feed_version AS BIGINT)) FROM fi WHERE fi.start_date <= b.event_date) AS feed_version
  FROM b
),
t AS (
  SELECT DISTINCT feed_version,
         regexp_replace(regexp_replace(regexp_replace(trip_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS trip_n,
         regexp_replace(route_id, '^\s+|\s+$', '', 'g') AS route_t
  FROM trips
),
known AS (SELECT DISTINCT feed_version, trip_n FROM t)
SELECT event_date, feed_version, count(*) AS n_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.feed_version = bv.feed_version AND k.trip_n = bv.trip_n)) AS unknown_trip,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM known k WHERE k.feed_version = bv.feed_version AND k.trip_n = bv.trip_n)
                          AND NOT EXISTS (SELECT 1 FROM t WHERE t.feed_version = bv.feed_version AND t.trip_n = bv.trip_n AND t.route_t = bv.route_t)) AS route_mismatch
FROM bv WHERE feed_version IS NOT NULL GROUP BY 1, 2
