-- Normalised stop ids shared by two or more distinct stored ids within one version.
WITH n AS (
  SELECT feed_version, stop_id,
         regexp_replace(regexp_replace(regexp_replace(stop_id, '^\s+|\s+$', '', 'g'), '\.0$', ''), '^0+(\d+)$', '\1') AS norm_stop_id
  FROM stops
)
SELECT feed_version, norm_stop_id, list_sort(list(DISTINCT stop_id)) AS raw_ids, count(DISTINCT stop_id) AS n_ids
FROM n GROUP BY 1, 2 HAVING count(DISTINCT stop_id) >= 2
