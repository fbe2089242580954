-- For each call of each run: the first report at it or beyond it, and the run's report before that one.
WITH rows AS MATERIALIZED (SELECT * FROM {{_run_rows}} r),
calls AS (SELECT feed_version, trip_id, stop_sequence, min(stop_id) AS stop_id FROM {{_calls}} c GROUP BY 1, 2, 3),
once AS (SELECT feed_version, trip_id, stop_id, min(stop_sequence) AS seq FROM calls GROUP BY 1, 2, 3 HAVING count(*) = 1),
placed AS (SELECT rows.*, seq FROM rows JOIN once USING (feed_version, trip_id, stop_id)),
runs AS (SELECT DISTINCT service_date, feed_version, vehicle_id, trip_id FROM rows),
reached AS (
  SELECT runs.*, calls.stop_sequence, calls.stop_id,
         (SELECT min(dt_colc) FROM placed p
          WHERE p.service_date = runs.service_date AND p.vehicle_id = runs.vehicle_id AND p.trip_id = runs.trip_id
            AND (seq > calls.stop_sequence OR seq = calls.stop_sequence AND standing)) AS not_after
  FROM runs JOIN calls USING (feed_version, trip_id)
)
SELECT service_date, feed_version, vehicle_id, trip_id, stop_sequence, stop_id,
       (SELECT max(dt_colc) FROM rows r
        WHERE r.service_date = reached.service_date AND r.vehicle_id = reached.vehicle_id AND r.trip_id = reached.trip_id
          AND r.dt_colc < reached.not_after) AS not_before,
       not_after
FROM reached
