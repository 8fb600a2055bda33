WITH {stored}
SELECT (SELECT count(*) FROM operator_registry) AS total_operadoras,
  CAST(coalesce(sum(valor_despesas), 0) AS DECIMAL(20,2)) AS total_despesas,
  coalesce(CAST(sum(valor_despesas) AS DOUBLE) / nullif(count(*), 0), 0.0) AS media_despesas,
  count(*) AS total_registros
FROM current_facts
