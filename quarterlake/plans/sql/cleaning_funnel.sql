WITH {ledger}
SELECT 'lines_read' AS metric, (SELECT count(*) FROM lines) AS n
UNION ALL SELECT 'claim_lines', count(*) FROM annotated
UNION ALL SELECT 'blank_key', count(*) FILTER (WHERE reg_ans IS NULL) FROM annotated
UNION ALL SELECT 'not_positive', count(*) FILTER (WHERE reg_ans IS NOT NULL AND valor <= 0) FROM annotated
UNION ALL SELECT 'unparseable', count(*) FILTER (WHERE reg_ans IS NOT NULL AND parsed IS NULL) FROM annotated
UNION ALL SELECT 'operator_quarters', count(*) FROM resolved
UNION ALL SELECT 'unmatched', count(*) FILTER (WHERE drop_reason = 'unmatched') FROM resolved
UNION ALL SELECT 'empty_tax_id', count(*) FILTER (WHERE drop_reason = 'empty tax id') FROM resolved
UNION ALL SELECT 'invalid_tax_id', count(*) FILTER (WHERE drop_reason = 'invalid tax id') FROM resolved
UNION ALL SELECT 'facts', count(*) FROM consolidated
