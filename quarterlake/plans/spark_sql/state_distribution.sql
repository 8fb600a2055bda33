-- Five states with the largest totals; the mean is per operator-quarter row.
SELECT o.uf, CAST(SUM(d.valor_despesas) AS DECIMAL(20,2)) AS total_despesas,
       CAST(ROUND(SUM(d.valor_despesas) / COUNT(*), 2) AS DECIMAL(15,2)) AS media_por_operadora,
       COUNT(DISTINCT d.cnpj) AS num_operadoras, COUNT(*) AS num_registros_trimestrais
FROM despesas_consolidadas d JOIN operadoras_cadastro o ON d.cnpj = o.cnpj
WHERE o.uf IS NOT NULL
GROUP BY o.uf ORDER BY total_despesas DESC, o.uf LIMIT 5
