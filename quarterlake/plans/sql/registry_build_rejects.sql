WITH {ledger},
kept AS (SELECT cnpj, src_row AS kept_src_row FROM operator_registry)
SELECT d.src_row, d.registro_operadora, d.cnpj_digits,
       CASE WHEN regexp_full_match(d.cnpj_digits, '[0-9]{14}') THEN 'repeated tax id' ELSE 'not 14 digits' END AS reason,
       CASE WHEN regexp_full_match(d.cnpj_digits, '[0-9]{14}') THEN k.kept_src_row END AS kept_src_row
FROM reg_digits d LEFT JOIN kept k ON d.cnpj_digits = k.cnpj
WHERE NOT regexp_full_match(d.cnpj_digits, '[0-9]{14}') OR k.kept_src_row <> d.src_row
