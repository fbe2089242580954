-- Per local landing day: entities lacking the fields bronze rows need.
WITH b AS (
  SELECT landed_at, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j FROM feed_payloads
),
a AS (
  SELECT landed_at, json_extract(j, '$.entity') AS ents FROM b
  WHERE j IS NOT NULL AND json_type(json_extract(j, '$.entity')) = 'ARRAY'
),
e AS (
  SELECT landed_at, json_extract(ents, '$[' || (i - 1) || ']') AS e
  FROM a, range(1, CAST(json_array_length(ents) AS BIGINT) + 1) AS r(i)
),
f AS (
  SELECT CAST(timezone('America/Toronto', landed_at) AS DATE) AS day,
         coalesce(json_type(json_extract(e, '$.vehicle.trip')), 'NULL') = 'NULL' AS no_trip,
         coalesce(json_type(json_extract(e, '$.vehicle.trip.route_id')), 'NULL') = 'NULL' AS no_route,
         NOT coalesce(regexp_full_match(trim(json_extract_string(e, '$.vehicle.timestamp')), '[+-]?\d{1,18}'), false)
           OR TRY_CAST(trim(json_extract_string(e, '$.vehicle.timestamp')) AS BIGINT) IS NULL AS bad_ts,
         coalesce(json_type(json_extract(e, '$.vehicle.vehicle.id')), 'NULL') = 'NULL' AS no_vid,
         coalesce(json_type(json_extract(e, '$.vehicle.position.latitude')), 'NULL') = 'NULL'
           OR coalesce(json_type(json_extract(e, '$.vehicle.position.longitude')), 'NULL') = 'NULL' AS no_pos
  FROM e
)
SELECT day, count(*) AS n_entities, count(*) FILTER (WHERE no_trip) AS no_trip, count(*) FILTER (WHERE no_route) AS no_route,
       count(*) FILTER (WHERE bad_ts) AS bad_timestamp, count(*) FILTER (WHERE no_vid) AS no_vehicle_id,
       count(*) FILTER (WHERE no_pos) AS no_position
FROM f
GROUP BY day
