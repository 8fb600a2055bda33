WITH lines AS (
  SELECT *, regexp_replace(regexp_replace(reg_ans, '^\s+|\s+$', '', 'g'), '^([0-9]+)\.0$', '\1') AS key,
         regexp_replace(vl_saldo_inicial, '^\s+|\s+$', '', 'g') AS opens, regexp_replace(vl_saldo_final, '^\s+|\s+$', '', 'g') AS closes
  FROM ledger_lines WHERE regexp_matches(file_name, '^[1-4]T[0-9]{4}')
  QUALIFY row_number() OVER (PARTITION BY file_name, line_no) = 1
),
balances AS (
  SELECT CASE WHEN regexp_full_match(key, '[0-9]+') THEN coalesce(nullif(ltrim(key, '0'), ''), '0') ELSE key END AS reg_ans,
         cd_conta_contabil, CAST(substr(file_name, 3, 4) AS INTEGER) AS ano, left(file_name, 2) AS trimestre,
         CAST(round(sum(coalesce(CASE
           WHEN regexp_full_match(opens, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(opens AS DECIMAL(28,6))
           WHEN regexp_full_match(opens, '[+-]?([0-9]{1,3}(\.[0-9]{3})+|[0-9]+)(,[0-9]+)?') THEN TRY_CAST(replace(replace(opens, '.', ''), ',', '.') AS DECIMAL(28,6)) END, 0)), 2) AS DECIMAL(30,2)) AS opening,
         CAST(round(sum(coalesce(CASE
           WHEN regexp_full_match(closes, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(closes AS DECIMAL(28,6))
           WHEN regexp_full_match(closes, '[+-]?([0-9]{1,3}(\.[0-9]{3})+|[0-9]+)(,[0-9]+)?') THEN TRY_CAST(replace(replace(closes, '.', ''), ',', '.') AS DECIMAL(28,6)) END, 0)), 2) AS DECIMAL(30,2)) AS closing
  FROM lines WHERE key NOT IN ('', 'nan') GROUP BY ALL
)
SELECT b.reg_ans, b.cd_conta_contabil, b.ano, b.trimestre, b.closing, n.opening AS next_opening, n.opening - b.closing AS difference
FROM balances b JOIN balances n ON n.reg_ans = b.reg_ans AND n.cd_conta_contabil = b.cd_conta_contabil
 AND n.ano * 4 + CAST(left(n.trimestre, 1) AS INTEGER) = b.ano * 4 + CAST(left(b.trimestre, 1) AS INTEGER) + 1
WHERE n.opening <> b.closing
