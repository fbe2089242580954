-- Stop calls with normalised ids and valid times in seconds of the service day.
SELECT feed_version, stop_sequence,
       regexp_replace(regexp_replace(regexp_replace(trip_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS trip_id,
       regexp_replace(regexp_replace(regexp_replace(stop_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS stop_id,
       CASE WHEN regexp_full_match(trim(arrival_time), '\d+:[0-5]\d:[0-5]\d') THEN
         CAST(split_part(trim(arrival_time), ':', 1) AS BIGINT) * 3600 + CAST(split_part(trim(arrival_time), ':', 2) AS BIGINT) * 60
         + CAST(split_part(trim(arrival_time), ':', 3) AS BIGINT) END AS arr_s,
       CASE WHEN regexp_full_match(trim(departure_time), '\d+:[0-5]\d:[0-5]\d') THEN
         CAST(split_part(trim(departure_time), ':', 1) AS BIGINT) * 3600 + CAST(split_part(trim(departure_time), ':', 2) AS BIGINT) * 60
         + CAST(split_part(trim(departure_time), ':', 3) AS BIGINT) END AS dep_s
FROM stop_times
