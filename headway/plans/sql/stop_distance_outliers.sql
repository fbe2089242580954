-- Reports more than 2 km from the stop they name (stops at the newest version).
WITH v AS (SELECT feed_version FROM stops ORDER BY CAST(feed_version AS BIGINT) DESC LIMIT 1),
s AS (
  SELECT regexp_replace(regexp_replace(regexp_replace(stop_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS sid,
         stop_lat, stop_lon
  FROM stops WHERE feed_version = (SELECT feed_version FROM v) AND stop_lat IS NOT NULL AND stop_lon IS NOT NULL
),
b AS (
  SELECT u_id, vehicle_id, timestamp, position_latitude AS lat, position_longitude AS lon,
         regexp_replace(regexp_replace(regexp_replace(stop_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS sid
  FROM position_reports WHERE position_latitude IS NOT NULL AND position_longitude IS NOT NULL
),
j AS (
  SELECT b.u_id, b.vehicle_id, b.timestamp, b.sid AS stop_id,
         2 * 6371 * atan2(sqrt(least(h0, 1.0)), sqrt(1 - least(h0, 1.0))) AS km
  FROM (
    SELECT b.*, s.stop_lat, s.stop_lon,
           pow(sin(radians(s.stop_lat - b.lat) / 2), 2)
             + cos(radians(b.lat)) * cos(radians(s.stop_lat)) * pow(sin(radians(s.stop_lon - b.lon) / 2), 2) AS h0
    FROM b JOIN s ON b.sid = s.sid
  ) b
)
SELECT * FROM j WHERE km > 2
