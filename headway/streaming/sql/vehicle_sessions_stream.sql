-- The streamed sessions equal the batch sessions over the same rows.
SELECT * FROM {{vehicle_sessions}} s
