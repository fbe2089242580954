-- Stops that moved more than ten metres between consecutive versions.
WITH v AS (SELECT DISTINCT feed_version FROM stops),
pairs AS (SELECT feed_version AS from_version, lead(feed_version) OVER (ORDER BY CAST(feed_version AS BIGINT)) AS to_version FROM v),
s AS (
  SELECT feed_version, stop_lat, stop_lon,
         regexp_replace(regexp_replace(regexp_replace(stop_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS sid
  FROM stops WHERE stop_lat IS NOT NULL AND stop_lon IS NOT NULL AND stop_id IS NOT NULL
),
j AS (
  SELECT o.sid AS stop_id, p.from_version, p.to_version,
         pow(sin(radians(n.stop_lat - o.stop_lat) / 2), 2)
           + cos(radians(o.stop_lat)) * cos(radians(n.stop_lat)) * pow(sin(radians(n.stop_lon - o.stop_lon) / 2), 2) AS a0
  FROM pairs p JOIN s o ON o.feed_version = p.from_version JOIN s n ON n.feed_version = p.to_version AND n.sid = o.sid
  WHERE p.to_version IS NOT NULL
)
SELECT stop_id, from_version, to_version,
       2 * 6371 * atan2(sqrt(CASE WHEN a0 > 1 THEN 1.0 ELSE a0 END), sqrt(1 - CASE WHEN a0 > 1 THEN 1.0 ELSE a0 END)) * 1000 AS moved_m
FROM j WHERE 2 * 6371 * atan2(sqrt(CASE WHEN a0 > 1 THEN 1.0 ELSE a0 END), sqrt(1 - CASE WHEN a0 > 1 THEN 1.0 ELSE a0 END)) * 1000 > 10
