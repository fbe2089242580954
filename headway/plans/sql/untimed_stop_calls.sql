-- Calls whose arrival or departure time is NULL, empty or not a valid H:MM:SS.
SELECT feed_version, trip_id, stop_sequence, arrival_time, departure_time
FROM stop_times
WHERE NOT coalesce(regexp_full_match(trim(arrival_time), '\d+:[0-5]\d:[0-5]\d'), false)
   OR NOT coalesce(regexp_full_match(trim(departure_time), '\d+:[0-5]\d:[0-5]\d'), false)
