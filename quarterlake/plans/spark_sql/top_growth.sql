-- Five operators with the largest growth between their own first and last stored quarter.
SELECT razao_social, cnpj, despesa_inicial, despesa_final,
       CAST(ROUND((despesa_final - despesa_inicial) * 100 / despesa_inicial, 2) AS DECIMAL(20,2)) AS crescimento_percentual
FROM (
  SELECT cnpj, MAX(razao_social) AS razao_social,
         MIN_BY(valor_despesas, STRUCT(ano, trimestre)) AS despesa_inicial,
         MAX_BY(valor_despesas, STRUCT(ano, trimestre)) AS despesa_final
  FROM despesas_consolidadas
  GROUP BY cnpj
  HAVING COUNT(*) > 1
)
WHERE despesa_inicial > 0 AND despesa_final > 0
ORDER BY crescimento_percentual DESC, cnpj
LIMIT 5
