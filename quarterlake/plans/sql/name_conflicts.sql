WITH {ledger}
SELECT cnpj, count(DISTINCT razao_social) AS num_names, list_sort(list(DISTINCT razao_social)) AS names
FROM consolidated WHERE razao_social IS NOT NULL GROUP BY cnpj HAVING count(DISTINCT razao_social) > 1
