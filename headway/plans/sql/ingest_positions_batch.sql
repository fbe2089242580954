-- Bronze rows replayed from landed payloads under the collector's five-minute key cache.
WITH b AS (
  SELECT poll_id, landed_at, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j FROM feed_payloads
),
a AS (
  SELECT poll_id, landed_at, json_extract(j, '$.entity') AS ents FROM b
  WHERE j IS NOT NULL AND json_type(json_extract(j, '$.entity')) = 'ARRAY'
),
e AS (
  SELECT poll_id, landed_at, CAST(i - 1 AS INTEGER) AS entity_index, json_extract(ents, '$[' || (i - 1) || ']') AS e
  FROM a, range(1, CAST(json_array_length(ents) AS BIGINT) + 1) AS r(i)
),
f AS (
SELECT poll_id, landed_at, entity_index,
       json_extract_string(e, '$.id') AS id,
       json_extract_string(e, '$.vehicle.trip.trip_id') AS trip_trip_id,
       json_extract_string(e, '$.vehicle.trip.schedule_relationship') AS trip_schedule_relationship,
       json_extract_string(e, '$.vehicle.trip.route_id') AS trip_route_id,
       TRY_CAST(json_extract_string(e, '$.vehicle.position.latitude') AS DOUBLE) AS position_latitude,
       TRY_CAST(json_extract_string(e, '$.vehicle.position.longitude') AS DOUBLE) AS position_longitude,
       TRY_CAST(json_extract_string(e, '$.vehicle.position.bearing') AS DOUBLE) AS position_bearing,
       TRY_CAST(json_extract_string(e, '$.vehicle.position.speed') AS DOUBLE) AS position_speed,
       json_extract_string(e, '$.vehicle.current_status') AS current_status,
       json_extract_string(e, '$.vehicle.timestamp') AS timestamp_text,
       CASE WHEN regexp_full_match(trim(json_extract_string(e, '$.vehicle.timestamp')), '[+-]?\d{1,18}')
            THEN TRY_CAST(trim(json_extract_string(e, '$.vehicle.timestamp')) AS BIGINT) END AS timestamp,
       json_extract_string(e, '$.vehicle.stop_id') AS stop_id,
       json_extract_string(e, '$.vehicle.vehicle.id') AS vehicle_id,
       json_extract_string(e, '$.vehicle.vehicle.label') AS vehicle_label
FROM e
),
rows AS (
  SELECT *, trip_route_id || '_' || vehicle_id || '_' || CAST(timestamp AS VARCHAR) AS u_id,
         to_timestamp(timestamp) AS dt_colc,
         CAST(timezone('America/Toronto', to_timestamp(timestamp)) AS DATE) AS obs_date
  FROM f WHERE timestamp IS NOT NULL
),
ranked AS (SELECT poll_id, row_number() OVER (ORDER BY landed_at, poll_id) AS poll_rank FROM feed_payloads),
r AS (SELECT rows.*, ranked.poll_rank FROM rows JOIN ranked USING (poll_id)),
per_poll AS (SELECT poll_rank, max(timestamp) AS pmax FROM r GROUP BY poll_rank),
prior AS (SELECT poll_rank, max(pmax) OVER (ORDER BY poll_rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM per_poll),
first_seen AS (SELECT u_id, min(poll_rank) AS first_rank FROM r WHERE u_id IS NOT NULL GROUP BY u_id),
kept AS (
  SELECT r.* FROM r LEFT JOIN prior USING (poll_rank) LEFT JOIN first_seen USING (u_id)
  WHERE NOT coalesce(first_rank < poll_rank AND timestamp >= prior_max - 300, false)
)
SELECT poll_id, u_id, id, trip_trip_id, trip_schedule_relationship, trip_route_id, position_latitude, position_longitude, position_bearing, position_speed, current_status, timestamp, stop_id, vehicle_id, vehicle_label, dt_colc, obs_date
FROM kept
