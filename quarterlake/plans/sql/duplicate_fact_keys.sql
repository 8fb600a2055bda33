SELECT cnpj, ano, trimestre, count(*) AS num_rows, list_sort(list(id)) AS ids
FROM expense_facts GROUP BY cnpj, ano, trimestre HAVING count(*) > 1
