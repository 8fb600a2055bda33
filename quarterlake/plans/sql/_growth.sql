g0 AS (
  SELECT cnpj, max(razao_social) AS razao_social, count(*) AS num_trimestres,
    arg_min(valor_despesas, ano * 4 + CAST(substr(trimestre, 1, 1) AS INTEGER)) AS ini,
    arg_max(valor_despesas, ano * 4 + CAST(substr(trimestre, 1, 1) AS INTEGER)) AS fim,
    arg_min(CAST(ano AS VARCHAR) || trimestre, ano * 4 + CAST(substr(trimestre, 1, 1) AS INTEGER)) AS first_period,
    arg_max(CAST(ano AS VARCHAR) || trimestre, ano * 4 + CAST(substr(trimestre, 1, 1) AS INTEGER)) AS last_period
  FROM current_facts GROUP BY cnpj
),
growth AS (
  SELECT cnpj, razao_social, ini AS despesa_inicial, fim AS despesa_final,
    CAST(CAST(sign(x) * ((abs(x) * 2 + i) // (2 * i)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS crescimento_percentual,
    num_trimestres, first_period, last_period
  FROM (SELECT *, CAST((fim - ini) * 100 AS HUGEINT) * 10000 AS x, CAST(ini * 100 AS HUGEINT) AS i FROM g0)
  WHERE num_trimestres >= 2 AND ini > 0 AND fim > 0
)
