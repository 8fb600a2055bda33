WITH {stored}
SELECT razao_social, uf, CAST(t AS DECIMAL(20,2)) AS total_despesas,
  CAST(CAST((CAST(t * 100 AS HUGEINT) * 2 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(15,2)) AS media_despesas,
  CAST(round(sd, 2) AS DECIMAL(15,2)) AS desvio_padrao, CAST(n AS INTEGER) AS num_registros
FROM (
  SELECT f.razao_social, coalesce(r.uf, 'N/A') AS uf, sum(f.valor_despesas) AS t,
    stddev_samp(f.valor_despesas) AS sd, count(*) AS n
  FROM current_facts f LEFT JOIN operator_registry r ON f.cnpj = r.cnpj GROUP BY ALL)
