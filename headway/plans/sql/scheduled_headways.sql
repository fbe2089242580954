-- Scheduled gaps between consecutive departures per route, direction, service, stop and hour.
WITH v AS (SELECT feed_version FROM stop_times ORDER BY CAST(feed_version AS BIGINT) DESC LIMIT 1),
c AS (
  SELECT trip_id,
         regexp_replace(regexp_replace(regexp_replace(stop_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS stop_id,
         CASE WHEN regexp_full_match(trim(departure_time), '(\d+):([0-5]\d):([0-5]\d)') THEN
           CAST(regexp_extract(trim(departure_time), '^(\d+)', 1) AS BIGINT) * 3600
           + CAST(regexp_extract(trim(departure_time), ':(\d\d):', 1) AS BIGINT) * 60
           + CAST(regexp_extract(trim(departure_time), ':(\d\d)$', 1) AS BIGINT) END AS dep_s
  FROM stop_times WHERE feed_version = (SELECT feed_version FROM v)
),
d AS (
  SELECT t.route_id, t.direction_id, t.service_id, c.stop_id, c.dep_s
  FROM c JOIN (SELECT * FROM trips WHERE feed_version = (SELECT feed_version FROM v)) t ON c.trip_id = t.trip_id
  WHERE c.dep_s IS NOT NULL
),
h AS (
  SELECT *, lead(dep_s) OVER (PARTITION BY route_id, direction_id, service_id, stop_id ORDER BY dep_s) - dep_s AS headway_s
  FROM d
)
SELECT route_id, direction_id, service_id, stop_id, CAST(floor(dep_s / 3600) AS INTEGER) AS dep_hour,
       count(*) AS n_departures, avg(headway_s) AS avg_headway_s, min(headway_s) AS min_headway_s, max(headway_s) AS max_headway_s
FROM h GROUP BY 1, 2, 3, 4, 5
