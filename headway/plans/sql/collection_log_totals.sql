-- Per log day: rows collected by polls, warning rows and event rows (identical rows once).
WITH d AS (SELECT DISTINCT * FROM ops_logs),
r AS (
  SELECT CAST(time_stamp AS DATE) AS log_date, warning_level,
         coalesce(reporter = 'Data Collector' AND warning_level = 1, false) AS is_poll,
         coalesce(TRY_CAST(regexp_extract(info, '->\s*(\d+)', 1) AS BIGINT), 0) AS n
  FROM d
)
SELECT log_date, CAST(sum(CASE WHEN is_poll THEN n ELSE 0 END) AS BIGINT) AS total_rows,
       count(*) FILTER (WHERE NOT is_poll AND warning_level >= 2) AS warnings,
       count(*) FILTER (WHERE NOT is_poll AND warning_level < 2) AS n_events
FROM r GROUP BY log_date
