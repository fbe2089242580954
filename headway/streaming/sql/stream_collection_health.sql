-- Five-minute poll volume, poll count and warnings from the log, identical rows once.
WITH d AS (SELECT DISTINCT * FROM ops_logs),
r AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, time_stamp) AS bucket_start, warning_level,
         coalesce(reporter = 'Data Collector' AND warning_level = 1, false) AS is_poll,
         coalesce(TRY_CAST(regexp_extract(info, '->\s*(\d+)', 1) AS BIGINT), 0) AS n
  FROM d
)
SELECT bucket_start, CAST(sum(CASE WHEN is_poll THEN n ELSE 0 END) AS BIGINT) AS new_rows,
       count(*) FILTER (WHERE is_poll) AS polls,
       count(*) FILTER (WHERE NOT is_poll AND warning_level >= 2) AS warnings
FROM r GROUP BY bucket_start
