-- Per pair of consecutive trip versions and route: trips added, removed and kept; within kept
-- trips, stop calls (trip, normalised stop, occurrence) added, removed and re-sequenced.
WITH vs AS (SELECT DISTINCT feed_version FROM trips),
p AS (
  SELECT feed_version AS from_version, lead(feed_version) OVER (ORDER BY TRY_CAST(feed_version AS BIGINT)) AS to_version FROM vs
),
pairs AS (SELECT * FROM p WHERE to_version IS NOT NULL),
t AS (SELECT DISTINCT feed_version, route_id, trip_id FROM trips WHERE trip_id IS NOT NULL),
o AS (SELECT p.from_version, p.to_version, t.route_id, t.trip_id FROM pairs p JOIN t ON t.feed_version = p.from_version),
n AS (SELECT p.from_version, p.to_version, t.route_id, t.trip_id FROM pairs p JOIN t ON t.feed_version = p.to_version),
tj AS (
  SELECT coalesce(o.from_version, n.from_version) AS from_version, coalesce(o.to_version, n.to_version) AS to_version,
         coalesce(o.route_id, n.route_id) AS route_id, coalesce(o.trip_id, n.trip_id) AS trip_id,
         o.trip_id IS NOT NULL AS in_old, n.trip_id IS NOT NULL AS in_new
  FROM o FULL OUTER JOIN n ON o.from_version = n.from_version AND o.route_id = n.route_id AND o.trip_id = n.trip_id
),
c AS (
  SELECT feed_version, trip_id, stop_n, stop_sequence,
         row_number() OVER (PARTITION BY feed_version, trip_id, stop_n ORDER BY stop_sequence) AS k
  FROM (
    SELECT feed_version, trip_id, stop_sequence,
           regexp_replace(regexp_replace(regexp_replace(stop_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS stop_n
    FROM stop_times WHERE trip_id IS NOT NULL
  ) WHERE stop_n IS NOT NULL
),
kept AS (SELECT from_version, to_version, route_id, trip_id FROM tj WHERE in_old AND in_new),
co AS (SELECT kept.from_version, kept.route_id, kept.trip_id, c.stop_n, c.k, c.stop_sequence AS s0
       FROM kept JOIN c ON c.feed_version = kept.from_version AND c.trip_id = kept.trip_id),
cn AS (SELECT kept.from_version, kept.route_id, kept.trip_id, c.stop_n, c.k, c.stop_sequence AS s1
       FROM kept JOIN c ON c.feed_version = kept.to_version AND c.trip_id = kept.trip_id),
cj AS (
  SELECT coalesce(co.from_version, cn.from_version) AS from_version, coalesce(co.route_id, cn.route_id) AS route_id,
         co.trip_id IS NOT NULL AS in_old, cn.trip_id IS NOT NULL AS in_new, s0, s1
  FROM co FULL OUTER JOIN cn ON co.from_version = cn.from_version AND co.route_id = cn.route_id AND co.trip_id = cn.trip_id
                            AND co.stop_n = cn.stop_n AND co.k = cn.k
),
cc AS (
  SELECT from_version, route_id, count(*) FILTER (WHERE NOT in_old) AS calls_added, count(*) FILTER (WHERE NOT in_new) AS calls_removed,
         count(*) FILTER (WHERE in_old AND in_new AND s0 IS DISTINCT FROM s1) AS calls_resequenced
  FROM cj GROUP BY 1, 2
),
tc AS (
  SELECT from_version, any_value(to_version) AS to_version, route_id, count(*) FILTER (WHERE NOT in_old) AS trips_added,
         count(*) FILTER (WHERE NOT in_new) AS trips_removed, count(*) FILTER (WHERE in_old AND in_new) AS trips_kept
  FROM tj GROUP BY from_version, route_id
)
SELECT tc.from_version, tc.to_version, tc.route_id, trips_added, trips_removed, trips_kept,
       coalesce(calls_added, 0) AS calls_added, coalesce(calls_removed, 0) AS calls_removed,
       coalesce(calls_resequenced, 0) AS calls_resequenced
FROM tc LEFT JOIN cc ON cc.from_version = tc.from_version AND cc.route_id = tc.route_id
