reg_digits AS (
  SELECT *, regexp_replace(coalesce(cnpj, ''), '[^0-9]', '', 'g') AS cnpj_digits FROM registry_raw
),
operator_registry AS (
  SELECT cnpj_digits AS cnpj,
         regexp_replace(registro_operadora, '^\s+|\s+$', '', 'g') AS registro_ans,
         razao_social, modalidade,
         nullif(upper(regexp_replace(uf, '^\s+|\s+$', '', 'g')), '') AS uf, src_row
  FROM reg_digits WHERE regexp_full_match(cnpj_digits, '[0-9]{14}')
  QUALIFY row_number() OVER (PARTITION BY cnpj_digits ORDER BY src_row) = 1
),
{facts}
