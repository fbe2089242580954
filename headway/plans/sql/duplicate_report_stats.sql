-- Per storage day: rows, distinct rows, distinct keys, keyless rows and repeated-key rows.
WITH a AS (
  SELECT obs_date, count(*) AS n_rows, count(DISTINCT u_id) AS distinct_uids,
         count(*) FILTER (WHERE u_id IS NULL) AS null_uid_rows,
         count(*) FILTER (WHERE u_id IS NOT NULL) AS keyed
  FROM position_reports GROUP BY 1
),
b AS (SELECT obs_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM position_reports) GROUP BY 1)
SELECT a.obs_date, n_rows, distinct_rows, distinct_uids, null_uid_rows, keyed - distinct_uids AS repeated_uid_rows
FROM a JOIN b ON a.obs_date IS NOT DISTINCT FROM b.obs_date
