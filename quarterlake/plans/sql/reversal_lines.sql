WITH {ledger}
SELECT reg_ans, trimestre, ano, count(*) AS num_lines, count(*) FILTER (WHERE parsed IS NULL) AS num_unparseable,
  count(*) FILTER (WHERE parsed < 0) AS num_negative,
  CAST(round(coalesce(sum(parsed) FILTER (WHERE parsed < 0), 0), 2) AS DECIMAL(20,2)) AS total_negative
FROM annotated WHERE reg_ans IS NOT NULL AND valor <= 0 GROUP BY ALL
