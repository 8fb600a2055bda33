WITH {stored}
SELECT id, cnpj FROM expense_facts WHERE cnpj IS NULL OR cnpj NOT IN (SELECT cnpj FROM operator_registry)
