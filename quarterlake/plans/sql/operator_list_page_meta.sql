WITH {stored}, {requests},
totals AS (SELECT request_id, count(*) AS total FROM matches GROUP BY request_id)
SELECT q.request_id, coalesce(t.total, 0) AS total, CAST(q.page AS INTEGER) AS page,
  CAST(q.page_limit AS INTEGER) AS page_limit,
  CAST(greatest(ceil(coalesce(t.total, 0) / q.page_limit), 1) AS BIGINT) AS pages,
  CASE WHEN q.lo > coalesce(t.total, 0) THEN 0 ELSE q.lo END AS first_shown,
  CASE WHEN q.lo > coalesce(t.total, 0) THEN 0 ELSE least(q.hi, coalesce(t.total, 0)) END AS last_shown
FROM list_reqs q LEFT JOIN totals t ON q.request_id = t.request_id
