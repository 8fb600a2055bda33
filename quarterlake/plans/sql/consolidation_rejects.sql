WITH {ledger}
SELECT reg_ans, trimestre, ano, valor_despesas, cnpj_digits AS cnpj, drop_reason AS reason
FROM resolved WHERE drop_reason IS NOT NULL
