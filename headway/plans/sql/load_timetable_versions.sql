-- Rows of each timetable table carrying each version listed in feed_info.
WITH v AS (SELECT DISTINCT feed_version FROM feed_info),
r AS (
  SELECT 'feed_info' AS table_name, feed_version FROM feed_info
  UNION ALL SELECT 'routes', feed_version FROM routes
  UNION ALL SELECT 'trips', feed_version FROM trips
  UNION ALL SELECT 'stops', feed_version FROM stops
  UNION ALL SELECT 'stop_times', feed_version FROM stop_times
),
n AS (SELECT table_name, feed_version, count(*) AS n_rows FROM r GROUP BY 1, 2),
t AS (SELECT * FROM (VALUES ('feed_info'), ('routes'), ('trips'), ('stops'), ('stop_times')) AS x(table_name))
SELECT t.table_name, v.feed_version, coalesce(n.n_rows, 0) AS n_rows
FROM t CROSS JOIN v LEFT JOIN n ON n.table_name = t.table_name AND n.feed_version = v.feed_version
