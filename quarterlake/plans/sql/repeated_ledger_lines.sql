SELECT file_name, line_no, count(*) AS copies FROM ledger_lines GROUP BY ALL HAVING count(*) > 1
