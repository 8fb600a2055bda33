WITH {stored}
SELECT ano, trimestre, CAST(t AS DECIMAL(20,2)) AS total_despesas, num_operadoras, n AS num_registros,
  CAST(CAST((CAST(t * 100 AS HUGEINT) * 2 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(15,2)) AS media_despesas
FROM (SELECT ano, trimestre, sum(valor_despesas) AS t, count(DISTINCT cnpj) AS num_operadoras, count(*) AS n
      FROM current_facts GROUP BY ano, trimestre)
