WITH lines AS (
  SELECT *, regexp_replace(regexp_replace(reg_ans, '^\s+|\s+$', '', 'g'), '^([0-9]+)\.0$', '\1') AS key, regexp_replace(vl_saldo_final, '^\s+|\s+$', '', 'g') AS amount,
         coalesce(upper(descricao) LIKE '%EVENTO%' OR upper(descricao) LIKE '%SINISTRO%', false) AS claim
  FROM ledger_lines WHERE regexp_matches(file_name, '^[1-4]T[0-9]{4}')
  QUALIFY row_number() OVER (PARTITION BY file_name, line_no) = 1
),
used AS (
  SELECT CASE WHEN regexp_full_match(key, '[0-9]+') THEN coalesce(nullif(ltrim(key, '0'), ''), '0') ELSE key END AS reg_ans,
         CAST(substr(file_name, 3, 4) AS INTEGER) AS ano, left(file_name, 2) AS trimestre, claim, cd_conta_contabil AS account,
         coalesce(CASE
           WHEN regexp_full_match(amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(amount AS DECIMAL(28,6))
           WHEN regexp_full_match(amount, '[+-]?([0-9]{1,3}(\.[0-9]{3})+|[0-9]+)(,[0-9]+)?') THEN TRY_CAST(replace(replace(amount, '.', ''), ',', '.') AS DECIMAL(28,6)) END, 0) AS valor
  FROM lines WHERE key NOT IN ('', 'nan') AND (claim OR cd_conta_contabil LIKE '311%')
),
accounts AS (SELECT DISTINCT reg_ans, ano, trimestre, claim, account FROM used),
below AS (
  SELECT DISTINCT a.* FROM accounts a JOIN accounts b USING (reg_ans, ano, trimestre, claim)
  WHERE b.account <> '' AND b.account <> a.account AND starts_with(a.account, b.account)
),
totals AS (
  SELECT reg_ans, ano, trimestre, CAST(round(sum(valor) FILTER (WHERE claim), 2) AS DECIMAL(30,2)) AS claims,
         CAST(round(sum(valor) FILTER (WHERE NOT claim), 2) AS DECIMAL(30,2)) AS premiums
  FROM used ANTI JOIN below USING (reg_ans, ano, trimestre, claim, account) GROUP BY ALL
)
SELECT *, CASE WHEN premiums > 0 THEN CAST(claims AS DOUBLE) / CAST(premiums AS DOUBLE) END AS ratio FROM totals
