WITH {stored},
grand AS (SELECT coalesce(sum(valor_despesas), 0) AS g FROM current_facts),
m AS (
  SELECT r.modalidade, sum(f.valor_despesas) AS t, count(DISTINCT f.cnpj) AS num_operadoras, count(*) AS n
  FROM current_facts f LEFT JOIN operator_registry r ON f.cnpj = r.cnpj GROUP BY r.modalidade
)
SELECT modalidade, CAST(t AS DECIMAL(20,2)) AS total_despesas, num_operadoras, n AS num_registros,
  CASE WHEN g > 0 THEN CAST((CAST(t * 100 AS HUGEINT) * 20000 + CAST(g * 100 AS HUGEINT)) // (2 * CAST(g * 100 AS HUGEINT)) AS DOUBLE) / 100
       ELSE 0.0 END AS percentual
FROM m, grand
