-- Rows collected per five-minute bucket between each day's first and last poll bucket.
WITH d AS (SELECT DISTINCT * FROM ops_logs),
p AS (
  SELECT CAST(time_stamp AS DATE) AS log_date, time_bucket(INTERVAL 5 MINUTE, time_stamp) AS bucket_start,
         coalesce(TRY_CAST(regexp_extract(info, '->\s*(\d+)', 1) AS BIGINT), 0) AS n
  FROM d WHERE reporter = 'Data Collector' AND warning_level = 1
),
s AS (SELECT log_date, bucket_start, sum(n) AS n FROM p GROUP BY 1, 2),
g AS (
  SELECT log_date, unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 5 MINUTE)) AS bucket_start
  FROM s GROUP BY log_date
),
f AS (SELECT g.log_date, g.bucket_start, CAST(coalesce(s.n, 0) AS BIGINT) AS new_rows FROM g LEFT JOIN s USING (log_date, bucket_start))
SELECT log_date, bucket_start, new_rows,
       CASE WHEN count(*) OVER w = 6 THEN avg(new_rows) OVER w END AS rolling_avg,
       hour(bucket_start) + minute(bucket_start) / 60.0 AS decimal_hour
FROM f WINDOW w AS (PARTITION BY log_date ORDER BY bucket_start ROWS BETWEEN 3 PRECEDING AND 2 FOLLOWING)
