-- Route key: every trip's stop calls at each table's newest version, with stop names and coordinates.
WITH vt AS (SELECT feed_version FROM trips ORDER BY CAST(feed_version AS BIGINT) DESC LIMIT 1),
vs AS (SELECT feed_version FROM stops ORDER BY CAST(feed_version AS BIGINT) DESC LIMIT 1),
vc AS (SELECT feed_version FROM stop_times ORDER BY CAST(feed_version AS BIGINT) DESC LIMIT 1),
v AS (SELECT feed_version FROM (SELECT * FROM vt UNION ALL SELECT * FROM vs UNION ALL SELECT * FROM vc)
      ORDER BY CAST(feed_version AS BIGINT) DESC LIMIT 1),
t AS (SELECT * FROM trips WHERE feed_version = (SELECT feed_version FROM vt)),
c AS (
  SELECT trip_id, stop_sequence,
         regexp_replace(regexp_replace(regexp_replace(stop_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS stop_id
  FROM stop_times WHERE feed_version = (SELECT feed_version FROM vc)
),
s AS (
  SELECT regexp_replace(regexp_replace(regexp_replace(stop_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS stop_id,
         stop_name, stop_lat, stop_lon
  FROM stops WHERE feed_version = (SELECT feed_version FROM vs) AND stop_id IS NOT NULL
)
SELECT t.route_id, t.service_id, t.trip_id, t.trip_headsign, t.direction_id, c.stop_sequence, c.stop_id,
       s.stop_name, s.stop_lat, s.stop_lon, (SELECT feed_version FROM v) AS feed_version
FROM t LEFT JOIN c ON t.trip_id = c.trip_id LEFT JOIN s ON c.stop_id = s.stop_id
