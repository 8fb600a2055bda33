WITH {stored}, {requests}
SELECT request_id, route, CAST(page AS INTEGER) AS page, CAST(page_limit AS INTEGER) AS page_limit,
  reason IS NULL AS valid, reason FROM validated
