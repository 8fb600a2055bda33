WITH {stored}, {states}
SELECT uf, CAST(t AS DECIMAL(20,2)) AS total_despesas, num_operadoras,
  CASE WHEN g > 0 THEN CAST((CAST(t * 100 AS HUGEINT) * 20000 + CAST(g * 100 AS HUGEINT)) // (2 * CAST(g * 100 AS HUGEINT)) AS DOUBLE) / 100
       ELSE 0.0 END AS percentual
FROM states, grand ORDER BY t DESC, uf
