-- Calls whose normalised stop id is no normalised stop id of the same version.
WITH s AS (
  SELECT DISTINCT feed_version,
         regexp_replace(regexp_replace(regexp_replace(stop_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS n
  FROM stops
)
SELECT c.feed_version, c.trip_id, c.stop_sequence, c.stop_id
FROM stop_times c
WHERE NOT EXISTS (
  SELECT 1 FROM s WHERE s.feed_version = c.feed_version
    AND s.n = regexp_replace(regexp_replace(regexp_replace(c.stop_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1')
)
