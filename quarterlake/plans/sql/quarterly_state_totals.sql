WITH {stored}
SELECT f.ano, f.trimestre, r.uf, CAST(sum(f.valor_despesas) AS DECIMAL(20,2)) AS total_despesas,
  count(DISTINCT f.cnpj) AS num_operadoras, count(*) AS num_registros
FROM current_facts f JOIN operator_registry r ON f.cnpj = r.cnpj WHERE r.uf IS NOT NULL
GROUP BY f.ano, f.trimestre, r.uf
