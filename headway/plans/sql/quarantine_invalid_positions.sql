-- Every bronze row failing a range check, with the failed checks in check order.
WITH r AS (
  SELECT *, round_even(position_latitude * 100000, 0) / 100000 AS lat_r,
         round_even(position_longitude * 100000, 0) / 100000 AS lon_r
  FROM position_reports
),
f AS (
  SELECT *, list_filter([
      CASE WHEN coalesce(position_speed BETWEEN 0 AND 120, false) THEN NULL ELSE 'speed' END,
      CASE WHEN coalesce(position_bearing BETWEEN 0 AND 360, false) THEN NULL ELSE 'bearing' END,
      CASE WHEN coalesce(lat_r BETWEEN 43.5 AND 44.0, false) THEN NULL ELSE 'latitude' END,
      CASE WHEN coalesce(lon_r BETWEEN -80.0 AND -79.4, false) THEN NULL ELSE 'longitude' END
    ], lambda x: x IS NOT NULL) AS failed
  FROM r
)
SELECT CAST(timezone('America/Toronto', dt_colc) AS DATE) AS obs_date, u_id, vehicle_id, timestamp,
       position_latitude, position_longitude, position_bearing, position_speed, failed
FROM f WHERE len(failed) > 0
