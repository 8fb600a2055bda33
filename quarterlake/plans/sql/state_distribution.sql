WITH {stored}, {states}
SELECT uf, CAST(t AS DECIMAL(20,2)) AS total_despesas,
  CAST(CAST((CAST(t * 100 AS HUGEINT) * 2 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(15,2)) AS media_por_operadora,
  num_operadoras, n AS num_registros_trimestrais
FROM states ORDER BY t DESC, uf LIMIT 5
