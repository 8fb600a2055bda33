WITH {ledger}
SELECT reg_ans, count(*) AS num_periods, CAST(sum(num_lines) AS BIGINT) AS num_lines,
       CAST(sum(valor_despesas) AS DECIMAL(20,2)) AS total
FROM resolved WHERE drop_reason = 'unmatched' GROUP BY reg_ans
