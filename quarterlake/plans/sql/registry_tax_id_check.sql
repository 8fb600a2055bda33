WITH {ledger} SELECT src_row, registro_operadora, cnpj_digits, reason IS NULL AS valid, reason FROM reg_checked
