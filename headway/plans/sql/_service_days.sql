-- The service day and version of each report time of each trip.
WITH starts AS (
  SELECT feed_version, TRY_CAST(strptime(trim(feed_start_date), '%Y%m%d') AS DATE) AS start_date
  FROM feed_info WHERE regexp_full_match(trim(feed_start_date), '\d{8}')
),
seen AS (
  SELECT DISTINCT dt_colc, CAST(timezone('America/Toronto', dt_colc) AS DATE) AS day,
         regexp_replace(regexp_replace(regexp_replace(trip_trip_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS trip_id
  FROM run_reports WHERE trip_trip_id IS NOT NULL
),
days AS (SELECT DISTINCT CAST(day - b AS DATE) AS d FROM seen, (VALUES (0), (1)) AS v(b)),
in_force AS (SELECT d, arg_max(feed_version, CAST(feed_version AS BIGINT)) AS feed_version FROM days JOIN starts ON start_date <= d GROUP BY d),
departs AS (SELECT feed_version, trip_id, min(dep_s) AS s FROM {{_calls}} c GROUP BY 1, 2),
candidates AS (
  SELECT seen.*, d AS service_date, feed_version,
         abs(epoch(dt_colc) - (epoch(timezone('America/Toronto', d + INTERVAL 12 HOUR)) - 43200 + s)) AS away
  FROM seen JOIN in_force ON d IN (day, day - 1) JOIN departs USING (feed_version, trip_id) WHERE s IS NOT NULL
)
SELECT dt_colc, trip_id, service_date, feed_version FROM candidates
QUALIFY row_number() OVER (PARTITION BY dt_colc, trip_id ORDER BY away, service_date DESC) = 1
