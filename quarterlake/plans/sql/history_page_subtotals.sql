WITH {stored}, {requests},
counts AS (SELECT cnpj, count(*) AS total FROM current_facts GROUP BY cnpj),
sums AS (SELECT request_id, sum(valor_despesas) AS sub, count(*) AS rows_on_page FROM history_rows GROUP BY request_id)
SELECT q.request_id, CAST(coalesce(s.sub, 0) AS DECIMAL(20,2)) AS subtotal, coalesce(s.rows_on_page, 0) AS rows_on_page,
  coalesce(c.total, 0) AS total, CAST(greatest(ceil(coalesce(c.total, 0) / q.page_limit), 1) AS BIGINT) AS pages
FROM history_reqs q LEFT JOIN counts c ON q.cnpj = c.cnpj LEFT JOIN sums s ON q.request_id = s.request_id
