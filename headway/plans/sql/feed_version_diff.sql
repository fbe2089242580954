-- Trips and stops added, removed, changed or unchanged between consecutive versions.
WITH tk AS (
  SELECT feed_version, trip_id AS k,
         list_sort(list(DISTINCT [route_id, service_id, trip_headsign, CAST(direction_id AS VARCHAR), block_id, shape_id])) AS rowset
  FROM trips GROUP BY 1, 2
),
sk AS (
  SELECT feed_version,
         regexp_replace(regexp_replace(regexp_replace(stop_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS k,
         list_sort(list(DISTINCT [stop_code, stop_name, CAST(stop_lat AS VARCHAR), CAST(stop_lon AS VARCHAR)])) AS rowset
  FROM stops GROUP BY 1, 2
),
keyed AS (SELECT 'trips' AS kind, * FROM tk UNION ALL SELECT 'stops', * FROM sk),
vers AS (SELECT DISTINCT kind, feed_version FROM keyed),
pairs AS (
  SELECT kind, feed_version AS from_version,
         lead(feed_version) OVER (PARTITION BY kind ORDER BY CAST(feed_version AS BIGINT)) AS to_version
  FROM vers
)
SELECT p.kind, p.from_version, p.to_version,
       (SELECT count(*) FROM keyed n WHERE n.kind = p.kind AND n.feed_version = p.to_version
          AND NOT EXISTS (SELECT 1 FROM keyed o WHERE o.kind = p.kind AND o.feed_version = p.from_version AND o.k IS NOT DISTINCT FROM n.k)) AS added,
       (SELECT count(*) FROM keyed o WHERE o.kind = p.kind AND o.feed_version = p.from_version
          AND NOT EXISTS (SELECT 1 FROM keyed n WHERE n.kind = p.kind AND n.feed_version = p.to_version AND o.k IS NOT DISTINCT FROM n.k)) AS removed,
       (SELECT count(*) FROM keyed o JOIN keyed n ON o.kind = n.kind AND o.k IS NOT DISTINCT FROM n.k
          WHERE o.kind = p.kind AND o.feed_version = p.from_version AND n.feed_version = p.to_version
            AND o.rowset IS DISTINCT FROM n.rowset) AS changed,
       (SELECT count(*) FROM keyed o JOIN keyed n ON o.kind = n.kind AND o.k IS NOT DISTINCT FROM n.k
          WHERE o.kind = p.kind AND o.feed_version = p.from_version AND n.feed_version = p.to_version
            AND o.rowset IS NOT DISTINCT FROM n.rowset) AS unchanged
FROM pairs p WHERE p.to_version IS NOT NULL
