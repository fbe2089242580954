-- Scheduled trips whose figures are implausible, one row per reason met.
WITH t AS (SELECT * FROM {{scheduled_trip_speeds}} s)
SELECT trip_id, feed_version, 'too_fast' AS reason, tot_dist, tot_trvl_time, avg_trvl_speed FROM t WHERE avg_trvl_speed > 80
UNION ALL
SELECT trip_id, feed_version, 'no_distance', tot_dist, tot_trvl_time, avg_trvl_speed FROM t WHERE tot_dist = 0 AND tot_trvl_time > 0
UNION ALL
SELECT trip_id, feed_version, 'unknown_time', tot_dist, tot_trvl_time, avg_trvl_speed FROM t WHERE tot_trip_time IS NULL
