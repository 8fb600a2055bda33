reg_digits AS (
  SELECT *, regexp_replace(coalesce(cnpj, ''), '[^0-9]', '', 'g') AS cnpj_digits FROM registry_raw
),
reg_checked AS (
  SELECT *,
    CASE WHEN cnpj_digits = '' THEN 'empty'
         WHEN length(cnpj_digits) <> 14 THEN 'length'
         WHEN regexp_full_match(cnpj_digits, '0+|1+|2+|3+|4+|5+|6+|7+|8+|9+') THEN 'repeated digit'
         WHEN (CASE WHEN s1 % 11 < 2 THEN 0 ELSE 11 - s1 % 11 END) <> ascii(substr(cnpj_digits, 13, 1)) - 48
           OR (CASE WHEN s2 % 11 < 2 THEN 0 ELSE 11 - s2 % 11 END) <> ascii(substr(cnpj_digits, 14, 1)) - 48
           THEN 'check digit' END AS reason
  FROM (
    SELECT *,
      CASE WHEN length(cnpj_digits) = 14 THEN list_sum(list_transform(range(12),
        lambda i: (ascii(substr(cnpj_digits, i + 1, 1)) - 48) * [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2][i + 1])) END AS s1,
      CASE WHEN length(cnpj_digits) = 14 THEN list_sum(list_transform(range(13),
        lambda i: (ascii(substr(cnpj_digits, i + 1, 1)) - 48) * [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2][i + 1])) END AS s2
    FROM reg_digits)
),
operator_registry AS (
  SELECT cnpj_digits AS cnpj,
         regexp_replace(registro_operadora, '^\s+|\s+$', '', 'g') AS registro_ans,
         razao_social, modalidade,
         nullif(upper(regexp_replace(uf, '^\s+|\s+$', '', 'g')), '') AS uf, src_row
  FROM reg_digits WHERE regexp_full_match(cnpj_digits, '[0-9]{14}')
  QUALIFY row_number() OVER (PARTITION BY cnpj_digits ORDER BY src_row) = 1
),
lines AS (
  SELECT * FROM ledger_lines QUALIFY row_number() OVER (PARTITION BY file_name, line_no) = 1
),
annotated AS (
  SELECT file_name, line_no, cd_conta_contabil, descricao,
    CASE WHEN k3 IN ('', 'nan') THEN NULL ELSE k3 END AS reg_ans,
    CASE WHEN regexp_matches(file_name, '^[0-9]T[0-9]{4}') THEN substr(file_name, 1, 1) || 'T' END AS trimestre,
    CASE WHEN regexp_matches(file_name, '^[0-9]T[0-9]{4}') THEN CAST(substr(file_name, 3, 4) AS INTEGER) END AS ano,
    parsed, coalesce(parsed, 0::DECIMAL(28,6)) AS valor
  FROM (
    SELECT *, CASE WHEN regexp_full_match(k2, '[0-9]+') THEN
                CASE WHEN ltrim(k2, '0') = '' THEN '0' ELSE ltrim(k2, '0') END ELSE k2 END AS k3
    FROM (
      SELECT *, regexp_replace(regexp_replace(reg_ans, '^\s+|\s+$', '', 'g'), '^([0-9]+)\.0$', '\1') AS k2,
        CASE WHEN regexp_full_match(regexp_replace(vl_saldo_final, '^\s+|\s+$', '', 'g'),
                                    '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(regexp_replace(vl_saldo_final, '^\s+|\s+$', '', 'g') AS DECIMAL(28,6)) END AS parsed
      FROM lines
      WHERE upper(descricao) LIKE '%EVENTO%' OR upper(descricao) LIKE '%SINISTRO%'))
),
claim_lines AS (
  SELECT file_name, line_no, reg_ans, cd_conta_contabil, descricao, trimestre, ano, valor
  FROM annotated WHERE reg_ans IS NOT NULL AND valor > 0
),
quarterly_totals AS (
  SELECT reg_ans, trimestre, ano, CAST(round(sum(valor), 2) AS DECIMAL(20,2)) AS valor_despesas,
         count(*) AS num_lines
  FROM claim_lines GROUP BY ALL
),
first_per_key AS (
  SELECT * FROM (
    SELECT *, CASE WHEN kk3 IN ('', 'nan') THEN NULL ELSE kk3 END AS key FROM (
      SELECT *, CASE WHEN regexp_full_match(kk2, '[0-9]+') THEN
                  CASE WHEN ltrim(kk2, '0') = '' THEN '0' ELSE ltrim(kk2, '0') END ELSE kk2 END AS kk3
      FROM (SELECT *, regexp_replace(regexp_replace(registro_operadora, '^\s+|\s+$', '', 'g'),
                                     '^([0-9]+)\.0$', '\1') AS kk2 FROM reg_checked)))
  WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY src_row) = 1
),
resolved AS (
  SELECT t.*, f.cnpj_digits, f.razao_social,
    CASE WHEN f.key IS NULL THEN 'unmatched' WHEN f.cnpj_digits = '' THEN 'empty tax id'
         WHEN f.reason IS NOT NULL THEN 'invalid tax id' END AS drop_reason
  FROM quarterly_totals t LEFT JOIN first_per_key f ON t.reg_ans = f.key
),
consolidated AS (
  SELECT reg_ans, cnpj_digits AS cnpj, razao_social, trimestre, ano,
         CAST(valor_despesas AS DECIMAL(15,2)) AS valor_despesas
  FROM resolved WHERE drop_reason IS NULL
),
enriched AS (
  SELECT c.reg_ans, c.cnpj, c.razao_social, c.trimestre, c.ano, c.valor_despesas,
         r.registro_ans, r.modalidade, r.uf
  FROM consolidated c LEFT JOIN operator_registry r ON c.cnpj = r.cnpj
)
