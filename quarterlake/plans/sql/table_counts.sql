WITH {ledger}, {facts},
good_registry AS (
  SELECT * FROM operator_registry
  WHERE (NOT regexp_full_match(cnpj, '[0-9]{14}')) IS NOT TRUE AND razao_social IS NOT NULL
    AND (uf IS NULL OR length(uf) = 2) AND (length(registro_ans) > 50) IS NOT TRUE
    AND (length(razao_social) > 255) IS NOT TRUE AND (length(modalidade) > 100) IS NOT TRUE
),
new_facts AS (
  SELECT c.* FROM consolidated c
  WHERE cnpj IS NOT NULL AND razao_social IS NOT NULL AND trimestre IS NOT NULL AND ano IS NOT NULL
    AND valor_despesas IS NOT NULL AND length(cnpj) <= 14 AND length(razao_social) <= 255
    AND trimestre IN ('1T', '2T', '3T', '4T') AND ano BETWEEN 2020 AND 2030 AND valor_despesas > 0
    AND (cnpj, ano, trimestre) NOT IN (SELECT (cnpj, ano, trimestre) FROM consolidated GROUP BY ALL HAVING count(*) > 1)
    AND cnpj IN (SELECT cnpj FROM operator_registry)
),
kept AS (
  SELECT * FROM expense_facts f
  WHERE NOT EXISTS (SELECT 1 FROM new_facts n WHERE n.cnpj = f.cnpj AND n.ano = f.ano AND n.trimestre = f.trimestre)
),
summary AS (
  SELECT f.razao_social, coalesce(r.uf, 'N/A') AS uf
  FROM current_facts f LEFT JOIN operator_registry r ON f.cnpj = r.cnpj GROUP BY ALL
)
SELECT 'operadoras_cadastro' AS tabela, (SELECT count(*) FROM good_registry) AS registros
UNION ALL SELECT 'despesas_consolidadas', (SELECT count(*) FROM kept) + (SELECT count(*) FROM new_facts)
UNION ALL SELECT 'despesas_agregadas', (SELECT count(*) FROM summary)
