states AS (
  SELECT r.uf, sum(f.valor_despesas) AS t, count(DISTINCT f.cnpj) AS num_operadoras, count(*) AS n
  FROM current_facts f JOIN operator_registry r ON f.cnpj = r.cnpj WHERE r.uf IS NOT NULL GROUP BY r.uf
),
grand AS (SELECT coalesce(sum(valor_despesas), 0) AS g FROM current_facts)
