-- Trips without calls and calls without a trip, per version, with their row counts.
WITH t AS (SELECT feed_version, trip_id, count(*) AS n FROM trips GROUP BY 1, 2),
c AS (SELECT feed_version, trip_id, count(*) AS n FROM stop_times GROUP BY 1, 2)
SELECT 'no_calls' AS kind, t.feed_version, t.trip_id, t.n AS n_rows FROM t
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.feed_version = t.feed_version AND c.trip_id = t.trip_id)
UNION ALL
SELECT 'orphan_calls', c.feed_version, c.trip_id, c.n FROM c
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.feed_version = c.feed_version AND t.trip_id = c.trip_id)
