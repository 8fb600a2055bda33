profiles AS (
  SELECT r.cnpj, r.registro_ans, r.razao_social, r.modalidade, r.uf,
    CAST(coalesce(s.t, 0) AS DECIMAL(20,2)) AS total_despesas, coalesce(s.n, 0) AS num_trimestres
  FROM operator_registry r
  LEFT JOIN (SELECT cnpj, sum(valor_despesas) AS t, count(*) AS n FROM current_facts GROUP BY cnpj) s ON r.cnpj = s.cnpj
)
