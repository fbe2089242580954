-- Reports stored on a later day than their local event day.
WITH e AS (SELECT obs_date, CAST(timezone('America/Toronto', dt_colc) AS DATE) AS event_date FROM position_reports)
SELECT obs_date, event_date, CAST(obs_date - event_date AS INTEGER) AS days_late, count(*) AS n_rows
FROM e WHERE event_date < obs_date GROUP BY 1, 2
