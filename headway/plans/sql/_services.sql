-- The routes, directions and services under which each trip is stored.
SELECT DISTINCT feed_version, route_id, direction_id, service_id,
       regexp_replace(regexp_replace(regexp_replace(trip_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS trip_id
FROM trips
