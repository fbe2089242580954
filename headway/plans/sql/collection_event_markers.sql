-- Informational non-poll log messages with their decimal hour (identical rows once).
WITH d AS (SELECT DISTINCT * FROM ops_logs)
SELECT CAST(time_stamp AS DATE) AS log_date, time_stamp, reporter, warning_level, info,
       hour(time_stamp) + minute(time_stamp) / 60.0 AS decimal_hour
FROM d
WHERE NOT coalesce(reporter = 'Data Collector' AND warning_level = 1, false) AND warning_level < 2
