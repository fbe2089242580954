-- Runs of consecutive collector warnings per log day, with the row just before each run.
WITH d AS (SELECT DISTINCT * FROM ops_logs),
o AS (
  SELECT *, CAST(time_stamp AS DATE) AS log_date,
         coalesce(reporter = 'Data Collector' AND warning_level = 2, false) AS is_out
  FROM d
),
w AS (
  SELECT *, lag(is_out) OVER x AS prev_out, lag(time_stamp) OVER x AS prev_time,
         row_number() OVER x AS rn
  FROM o
  WINDOW x AS (PARTITION BY log_date ORDER BY time_stamp NULLS FIRST, reporter NULLS FIRST, warning_level NULLS FIRST, info NULLS FIRST)
),
s AS (
  SELECT *, sum(CASE WHEN is_out AND NOT coalesce(prev_out, false) THEN 1 ELSE 0 END)
              OVER (PARTITION BY log_date ORDER BY rn ROWS UNBOUNDED PRECEDING) AS run
  FROM w
)
SELECT log_date, min(time_stamp) AS start_ts, max(time_stamp) AS end_ts,
       max(CASE WHEN NOT coalesce(prev_out, false) THEN prev_time END) AS prev_ts, count(*) AS n_rows
FROM s WHERE is_out GROUP BY log_date, run
