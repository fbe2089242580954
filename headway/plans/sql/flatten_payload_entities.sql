-- One raw row per entity of every payload whose body is a JSON object with an entity array.
WITH b AS (
  SELECT poll_id, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j FROM feed_payloads
),
a AS (
  SELECT poll_id, json_extract(j, '$.entity') AS ents FROM b
  WHERE j IS NOT NULL AND json_type(json_extract(j, '$.entity')) = 'ARRAY'
),
e AS (
  SELECT poll_id, CAST(i - 1 AS INTEGER) AS entity_index, json_extract(ents, '$[' || (i - 1) || ']') AS e
  FROM a, range(1, CAST(json_array_length(ents) AS BIGINT) + 1) AS r(i)
)
SELECT poll_id, entity_index,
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
