-- Bodies landed two or more times: the earliest copy, the number of copies and all poll ids.
SELECT arg_min(poll_id, {'l': landed_at, 'p': poll_id}) AS first_poll_id, count(*) AS copies,
       list_sort(list(poll_id)) AS poll_ids
FROM feed_payloads
GROUP BY body
HAVING count(*) >= 2
