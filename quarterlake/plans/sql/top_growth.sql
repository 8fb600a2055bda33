WITH {stored}, {growth}
SELECT razao_social, cnpj, despesa_inicial, despesa_final, crescimento_percentual
FROM growth ORDER BY crescimento_percentual DESC, cnpj LIMIT 5
