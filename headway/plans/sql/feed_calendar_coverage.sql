-- When each version was in force: its dates, the next version and any overlap.
WITH g AS (
  SELECT feed_version,
         min(CASE WHEN regexp_full_match(trim(feed_start_date), '\d{8}') THEN TRY_CAST(strptime(trim(feed_start_date), '%Y%m%d') AS DATE) END) AS start_date,
         max(CASE WHEN regexp_full_match(trim(feed_end_date), '\d{8}') THEN TRY_CAST(strptime(trim(feed_end_date), '%Y%m%d') AS DATE) END) AS end_date
  FROM feed_info GROUP BY feed_version
),
n AS (
  SELECT *, lead(feed_version) OVER w AS next_version, lead(start_date) OVER w AS next_start
  FROM g WINDOW w AS (ORDER BY CAST(feed_version AS BIGINT))
)
SELECT feed_version, start_date, end_date, next_version,
       CASE WHEN end_date IS NULL THEN CAST(next_start - INTERVAL 1 DAY AS DATE)
            WHEN next_start IS NULL THEN end_date
            ELSE least(end_date, CAST(next_start - INTERVAL 1 DAY AS DATE)) END AS in_force_to,
       next_start <= end_date AS overlap
FROM n
