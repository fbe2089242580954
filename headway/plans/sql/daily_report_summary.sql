-- Silver funnel counts, collection totals and outage counts per day, full outer on the date.
WITH f AS (SELECT * FROM {{silver_quality_funnel}} a),
t AS (SELECT * FROM {{collection_log_totals}} b),
o AS (SELECT log_date, count(*) AS n FROM {{collection_outages}} c GROUP BY log_date),
days AS (SELECT obs_date AS day FROM f UNION SELECT log_date FROM t UNION SELECT log_date FROM o)
SELECT d.day, f.raw_rows, f.bad_rows, f.final_rows, t.total_rows AS collected_rows, t.warnings,
       CASE WHEN t.log_date IS NOT NULL OR o.log_date IS NOT NULL THEN coalesce(o.n, 0) END AS n_outages
FROM days d
LEFT JOIN f ON f.obs_date = d.day
LEFT JOIN t ON t.log_date = d.day
LEFT JOIN o ON o.log_date = d.day
