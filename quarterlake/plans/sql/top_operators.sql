WITH {stored},
top AS (
  SELECT cnpj, razao_social, CAST(sum(valor_despesas) AS DECIMAL(20,2)) AS total_despesas
  FROM current_facts GROUP BY cnpj, razao_social ORDER BY total_despesas DESC, cnpj, razao_social LIMIT 5
)
SELECT CAST(row_number() OVER (ORDER BY t.total_despesas DESC, t.cnpj, t.razao_social) AS INTEGER) AS posicao,
  t.cnpj, t.razao_social, t.total_despesas, r.uf
FROM top t LEFT JOIN operator_registry r ON t.cnpj = r.cnpj
