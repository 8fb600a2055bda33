current_facts AS (
  SELECT id, cnpj, razao_social, trimestre, ano, valor_despesas, created_at FROM expense_facts
  WHERE cnpj IS NOT NULL AND razao_social IS NOT NULL AND trimestre IS NOT NULL AND ano IS NOT NULL
    AND valor_despesas IS NOT NULL AND length(cnpj) <= 14 AND length(razao_social) <= 255
    AND trimestre IN ('1T', '2T', '3T', '4T') AND ano BETWEEN 2020 AND 2030 AND valor_despesas > 0
    AND cnpj IN (SELECT cnpj FROM operator_registry)
  QUALIFY row_number() OVER (PARTITION BY cnpj, ano, trimestre ORDER BY id DESC) = 1
)
