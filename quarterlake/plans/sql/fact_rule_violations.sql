SELECT id, rule FROM (
  SELECT id, unnest([
    CASE WHEN cnpj IS NULL THEN 'cnpj_not_null' END,
    CASE WHEN razao_social IS NULL THEN 'razao_social_not_null' END,
    CASE WHEN trimestre IS NULL THEN 'trimestre_not_null' END,
    CASE WHEN ano IS NULL THEN 'ano_not_null' END,
    CASE WHEN valor_despesas IS NULL THEN 'valor_not_null' END,
    CASE WHEN length(cnpj) > 14 THEN 'cnpj_length' END,
    CASE WHEN length(razao_social) > 255 THEN 'razao_social_length' END,
    CASE WHEN trimestre NOT IN ('1T', '2T', '3T', '4T') THEN 'trimestre_valido' END,
    CASE WHEN NOT (ano BETWEEN 2020 AND 2030) THEN 'ano_valido' END,
    CASE WHEN NOT (valor_despesas > 0) THEN 'valor_positivo' END]) AS rule
  FROM expense_facts) WHERE rule IS NOT NULL
