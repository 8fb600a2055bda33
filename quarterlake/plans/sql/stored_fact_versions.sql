SELECT cnpj, ano, trimestre, row_number() OVER w AS version, id, valor_despesas, created_at,
       CAST(valor_despesas - lag(valor_despesas) OVER w AS DECIMAL(16,2)) AS difference
FROM expense_facts
WINDOW w AS (PARTITION BY cnpj, ano, trimestre ORDER BY id)
QUALIFY count(*) OVER (PARTITION BY cnpj, ano, trimestre) > 1
