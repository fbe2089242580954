-- Silver rows: validated reports, earliest per standing position, matched to the route key.
WITH vt AS (SELECT feed_version FROM trips ORDER BY CAST(feed_version AS BIGINT) DESC LIMIT 1),
vs AS (SELECT feed_version FROM stops ORDER BY CAST(feed_version AS BIGINT) DESC LIMIT 1),
vc AS (SELECT feed_version FROM stop_times ORDER BY CAST(feed_version AS BIGINT) DESC LIMIT 1),
k AS (
  SELECT regexp_replace(regexp_replace(regexp_replace(t.trip_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS trip_n,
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
f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY day, vehicle_id, trip_n, lat_r, lon_r, current_status, stop_n
      ORDER BY timestamp NULLS FIRST, trip_schedule_relationship NULLS FIRST, trip_route_id NULLS FIRST,
               position_bearing NULLS FIRST, position_speed NULLS FIRST, u_id NULLS FIRST, id NULLS FIRST,
               vehicle_label NULLS FIRST, position_latitude NULLS FIRST, position_longitude NULLS FIRST,
               dt_colc NULLS FIRST, obs_date NULLS FIRST) AS rn
    FROM p
    WHERE position_speed BETWEEN 0 AND 120 AND position_bearing BETWEEN 0 AND 360
      AND lat_r BETWEEN 43.5 AND 44.0 AND lon_r BETWEEN -80.0 AND -79.4
  ) WHERE rn = 1
),
j AS (
  SELECT f.*, k.service_id, k.trip_headsign, k.direction_id, k.stop_sequence, k.stop_name, k.stop_lat, k.stop_lon
  FROM f LEFT JOIN k ON f.trip_n = k.trip_n AND f.stop_n = k.stop_n
),
m AS (
  SELECT *,
         CASE WHEN vehicle_id IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY day, vehicle_id, dt_colc) END AS n_ts,
         pow(sin(radians(stop_lat - lat_r) / 2), 2)
           + cos(radians(lat_r)) * cos(radians(stop_lat)) * pow(sin(radians(stop_lon - lon_r) / 2), 2) AS a0,
         timezone('America/Toronto', dt_colc) AS lt
  FROM j
)
SELECT DISTINCT day AS obs_date, trip_n AS trip_trip_id, trip_schedule_relationship, trip_route_id, service_id,
       trip_headsign, direction_id, dt_colc AS batch_timestamp, CAST(hour(lt) AS INTEGER) AS hour_of_day,
       dayname(lt) AS day_of_week, dayofweek(lt) IN (0, 6) AS is_weekend, CAST(n_ts AS BIGINT) AS obs_per_btch_tmstmp,
       vehicle_id, lat_r AS position_latitude, lon_r AS position_longitude, position_bearing,
       position_speed AS speed_kmph, current_status, stop_sequence, stop_n AS stop_id, stop_name, stop_lat, stop_lon,
       CAST(floor(CAST(CAST(2 * 6371 * atan2(sqrt(CASE WHEN a0 > 1 THEN 1.0 ELSE a0 END), sqrt(1 - CASE WHEN a0 > 1 THEN 1.0 ELSE a0 END)) AS VARCHAR) AS DECIMAL(38, 16)) * 100) / 100 AS DOUBLE) AS km2nxtstp
FROM m
