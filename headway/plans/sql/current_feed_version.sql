-- Newest version of each timetable table; with no stored route key or trip speeds, both are stale.
WITH m AS (
  SELECT (SELECT max(CAST(feed_version AS BIGINT)) FROM trips) AS tv,
         (SELECT max(CAST(feed_version AS BIGINT)) FROM stops) AS sv,
         (SELECT max(CAST(feed_version AS BIGINT)) FROM stop_times) AS cv,
         (SELECT max(CAST(feed_version AS BIGINT)) FROM feed_info) AS fv
)
SELECT CAST(tv AS VARCHAR) AS trips_version, CAST(sv AS VARCHAR) AS stops_version, CAST(cv AS VARCHAR) AS stop_times_version,
       CAST(fv AS VARCHAR) AS feed_info_version, CAST(greatest(tv, sv, cv) AS VARCHAR) AS current_version,
       coalesce(greatest(tv, sv, cv), 0) > 0 AS route_key_stale, coalesce(fv, 0) > 0 AS speeds_stale
FROM m
