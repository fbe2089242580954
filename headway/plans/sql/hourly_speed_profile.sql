-- Mean speed per route, local hour and weekend flag from clean reports.
WITH d AS (SELECT DISTINCT * FROM position_reports),
c AS (
  SELECT *, timezone('America/Toronto', dt_colc) AS lt
  FROM d
  WHERE position_speed BETWEEN 0 AND 120 AND position_bearing BETWEEN 0 AND 360
    AND round_even(position_latitude * 100000, 0) / 100000 BETWEEN 43.5 AND 44.0
    AND round_even(position_longitude * 100000, 0) / 100000 BETWEEN -80.0 AND -79.4
    AND trip_route_id IS NOT NULL
)
SELECT regexp_replace(trip_route_id, '^\s+|\s+$', '', 'g') AS route_id,
       CAST(hour(lt) AS INTEGER) AS hour_of_day,
       dayofweek(lt) IN (0, 6) AS is_weekend,
       count(*) AS n_reports, avg(position_speed) AS avg_speed,
       avg(CASE WHEN position_speed > 0 THEN position_speed END) AS moving_avg_speed
FROM c
GROUP BY 1, 2, 3
