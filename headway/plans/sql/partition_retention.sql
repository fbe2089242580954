-- Daily bronze partitions: the 30 newest well-formed dates retained, the rest expired.
WITH p AS (SELECT CAST(obs_date AS VARCHAR) AS obs_date, count(*) AS n_rows FROM position_reports GROUP BY 1),
q AS (SELECT *, coalesce(regexp_full_match(obs_date, '\d{4}-\d{2}-\d{2}') AND TRY_CAST(obs_date AS DATE) IS NOT NULL, false) AS ok FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY ok ORDER BY obs_date DESC) AS rk FROM q)
SELECT obs_date, n_rows, CASE WHEN ok AND rk <= 30 THEN 'retained' ELSE 'expired' END AS state,
       CASE WHEN NOT ok THEN 'malformed' WHEN rk > 30 THEN 'age' END AS reason
FROM r
