-- Reports whose local event day is after their storage day or more than a week before it.
WITH e AS (SELECT *, CAST(timezone('America/Toronto', dt_colc) AS DATE) AS event_date FROM position_reports)
SELECT obs_date, event_date,
       CASE WHEN event_date > obs_date THEN 'ahead' ELSE 'behind' END AS kind,
       u_id, vehicle_id, timestamp
FROM e
WHERE event_date > obs_date OR event_date < obs_date - INTERVAL 7 DAY
