WITH {stored}, {profiles},
m AS (SELECT *, round(total_despesas, 2) AS t FROM profiles)
SELECT cnpj,
  CASE WHEN regexp_full_match(cnpj, '[0-9]{14}')
       THEN substr(cnpj, 1, 2) || '.' || substr(cnpj, 3, 3) || '.' || substr(cnpj, 6, 3) || '/' || substr(cnpj, 9, 4) || '-' || substr(cnpj, 13, 2)
       ELSE cnpj END AS cnpj_fmt,
  CASE WHEN coalesce(t, 0) = 0 THEN 'R$ 0,00'
       ELSE 'R$' || chr(160) || replace(format('{:,d}', CAST(floor(t) AS BIGINT)), ',', '.') || ','
            || lpad(CAST(CAST((t - floor(t)) * 100 AS INTEGER) AS VARCHAR), 2, '0') END AS total_fmt,
  CASE WHEN coalesce(t, 0) = 0 THEN 'R$ 0'
       WHEN total_despesas >= 1000000000 THEN 'R$ ' || CAST(CAST(round(total_despesas * 0.000000001, 2) AS DECIMAL(38,2)) AS VARCHAR) || ' bi'
       WHEN total_despesas >= 1000000 THEN 'R$ ' || CAST(CAST(round(total_despesas * 0.000001, 2) AS DECIMAL(38,2)) AS VARCHAR) || ' mi'
       WHEN total_despesas >= 1000 THEN 'R$ ' || CAST(CAST(round(total_despesas * 0.001, 2) AS DECIMAL(38,2)) AS VARCHAR) || ' mil'
       ELSE 'R$ ' || CAST(CAST(round(total_despesas, 2) AS DECIMAL(38,2)) AS VARCHAR) END AS total_curto,
  CASE WHEN razao_social IS NULL THEN '' WHEN length(razao_social) > 30 THEN substr(razao_social, 1, 30) || '...'
       ELSE razao_social END AS nome_curto,
  coalesce(nullif(uf, ''), '-') AS uf_fmt
FROM m
