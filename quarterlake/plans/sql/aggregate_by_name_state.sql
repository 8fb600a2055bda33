WITH {ledger}
SELECT razao_social, uf, CAST(sum(valor_despesas) AS DECIMAL(20,2)) AS total_despesas,
  CAST(CAST((CAST(sum(valor_despesas) * 100 AS HUGEINT) * 2 + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.01
       AS DECIMAL(15,2)) AS media_despesas,
  coalesce(stddev_samp(valor_despesas), 0.0) AS desvio_padrao, count(*) AS num_registros
FROM enriched WHERE razao_social IS NOT NULL AND uf IS NOT NULL
GROUP BY razao_social, uf ORDER BY total_despesas DESC, razao_social, uf
