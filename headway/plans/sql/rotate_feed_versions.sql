-- Per timetable table and version: rows kept live or archived (at or below the second newest version).
WITH r AS (
  SELECT 'feed_info' AS table_name, feed_version FROM feed_info
  UNION ALL SELECT 'routes', feed_version FROM routes
  UNION ALL SELECT 'trips', feed_version FROM trips
  UNION ALL SELECT 'stops', feed_version FROM stops
  UNION ALL SELECT 'stop_times', feed_version FROM stop_times
),
v AS (
  SELECT table_name, feed_version, CAST(feed_version AS BIGINT) AS vn,
         dense_rank() OVER (PARTITION BY table_name ORDER BY CAST(feed_version AS BIGINT) DESC) AS dr
  FROM (SELECT DISTINCT table_name, feed_version FROM r)
),
cut AS (SELECT table_name, max(CASE WHEN dr = 2 THEN vn END) AS second FROM v GROUP BY table_name)
SELECT r.table_name, r.feed_version,
       CASE WHEN cut.second IS NOT NULL AND CAST(r.feed_version AS BIGINT) <= cut.second THEN 'archived' ELSE 'live' END AS state,
       count(*) AS n_rows
FROM r JOIN cut USING (table_name)
GROUP BY 1, 2, 3
