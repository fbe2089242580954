-- Per poll with a non-empty entity array: entities, newest report time, landing lag, stale and repeated entities.
WITH b AS (
  SELECT poll_id, landed_at, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j FROM feed_payloads
),
a AS (
  SELECT poll_id, landed_at, json_extract(j, '$.entity') AS ents FROM b
  WHERE j IS NOT NULL AND json_type(json_extract(j, '$.entity')) = 'ARRAY' AND json_array_length(json_extract(j, '$.entity')) > 0
),
e AS (
  SELECT poll_id, landed_at, json_extract(ents, '$[' || (i - 1) || ']') AS e
  FROM a, range(1, CAST(json_array_length(ents) AS BIGINT) + 1) AS r(i)
),
f AS (
  SELECT poll_id, landed_at, CAST(floor(epoch(landed_at)) AS BIGINT) AS landed_s,
         json_extract_string(e, '$.vehicle.vehicle.id') AS vid,
         CASE WHEN regexp_full_match(trim(json_extract_string(e, '$.vehicle.timestamp')), '[+-]?\d{1,18}')
              THEN TRY_CAST(trim(json_extract_string(e, '$.vehicle.timestamp')) AS BIGINT) END AS ts
  FROM e
)
SELECT poll_id, landed_at, CAST(count(*) AS INTEGER) AS n_entities, max(ts) AS max_ts,
       any_value(landed_s) - max(ts) AS lag_s,
       count(*) FILTER (WHERE ts < landed_s - 300) AS stale_entities,
       count(*) FILTER (WHERE vid IS NOT NULL AND ts IS NOT NULL)
         - count(DISTINCT CASE WHEN vid IS NOT NULL AND ts IS NOT NULL THEN {'v': vid, 't': ts} END) AS dup_entities
FROM f
GROUP BY poll_id, landed_at
