-- Per local day: raw, bad, operable, deduplicated and silver row counts.
WITH vt AS (SELECT feed_version FROM trips ORDER BY CAST(feed_version AS BIGINT) DESC LIMIT 1),
vs AS (SELECT feed_version FROM stops ORDER BY CAST(feed_version AS BIGINT) DESC LIMIT 1),
vc AS (SELECT feed_version FROM stop_times ORDER BY CAST(feed_version AS BIGINT) DESC LIMIT 1),
k AS (
  SELECT DISTINCT regexp_replace(regexp_replace(regexp_replace(t.trip_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS trip_n,
         c.stop_id AS stop_n, t.service_id, t.trip_headsign, t.direction_id, c.stop_sequence, s.stop_name, s.stop_lat, s.stop_lon
  FROM (SELECT * FROM trips WHERE feed_version = (SELECT feed_version FROM vt)) t
  JOIN (SELECT trip_id, stop_sequence,
               regexp_replace(regexp_replace(regexp_replace(stop_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS stop_id
        FROM stop_times WHERE feed_version = (SELECT feed_version FROM vc)) c ON t.trip_id = c.trip_id
  LEFT JOIN (SELECT regexp_replace(regexp_replace(regexp_replace(stop_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS stop_id,
                    stop_name, stop_lat, stop_lon
             FROM stops WHERE feed_version = (SELECT feed_version FROM vs)) s ON c.stop_id = s.stop_id
  WHERE c.stop_id IS NOT NULL
),
p AS (
  SELECT *, CAST(timezone('America/Toronto', dt_colc) AS DATE) AS day,
         round_even(position_latitude * 100000, 0) / 100000 AS lat_r,
         round_even(position_longitude * 100000, 0) / 100000 AS lon_r,
         regexp_replace(regexp_replace(regexp_replace(trip_trip_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS trip_n,
         regexp_replace(regexp_replace(regexp_replace(stop_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS stop_n
  FROM position_reports
),
v AS (
  SELECT *, coalesce(position_speed BETWEEN 0 AND 120 AND position_bearing BETWEEN 0 AND 360
                     AND lat_r BETWEEN 43.5 AND 44.0 AND lon_r BETWEEN -80.0 AND -79.4, false) AS ok
  FROM p
),
counts AS (SELECT day, count(*) AS raw_rows, count(*) FILTER (WHERE NOT ok) AS bad_rows FROM v GROUP BY day),
f AS (
  SELECT DISTINCT day, vehicle_id, trip_n, lat_r, lon_r, current_status, stop_n FROM v WHERE ok
),
per_key AS (
  SELECT f.day, f.vehicle_id, f.trip_n, f.lat_r, f.lon_r, f.current_status, f.stop_n,
         count(k.trip_n) AS matches
  FROM f LEFT JOIN k ON f.trip_n = k.trip_n AND f.stop_n = k.stop_n
  GROUP BY ALL
),
stages AS (SELECT day, count(*) AS dedup_rows, sum(greatest(matches, 1)) AS final_rows FROM per_key GROUP BY day)
SELECT c.day AS obs_date, raw_rows, bad_rows, raw_rows - bad_rows AS operable_rows,
       coalesce(dedup_rows, 0) AS dedup_rows, CAST(coalesce(final_rows, 0) AS BIGINT) AS final_rows
FROM counts c LEFT JOIN stages s ON c.day IS NOT DISTINCT FROM s.day
