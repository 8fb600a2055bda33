WITH {stored}
SELECT cnpj, rule FROM (
  SELECT cnpj, unnest([
    CASE WHEN NOT regexp_full_match(cnpj, '[0-9]{14}') THEN 'cnpj_formato' END,
    CASE WHEN razao_social IS NULL THEN 'razao_social_not_null' END,
    CASE WHEN uf IS NOT NULL AND length(uf) <> 2 THEN 'uf_formato' END,
    CASE WHEN length(registro_ans) > 50 THEN 'registro_ans_length' END,
    CASE WHEN length(razao_social) > 255 THEN 'razao_social_length' END,
    CASE WHEN length(modalidade) > 100 THEN 'modalidade_length' END]) AS rule
  FROM operator_registry) WHERE rule IS NOT NULL
