SELECT id, CASE WHEN regexp_full_match(cnpj, '[0-9]{1,13}') THEN lpad(cnpj, 14, '0') ELSE cnpj END AS cnpj,
  razao_social, trimestre, ano, valor_despesas, created_at
FROM expense_facts
