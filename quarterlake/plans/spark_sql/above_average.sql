-- Operators above the overall mean in at least two distinct quarters.
WITH stats AS (SELECT SUM(valor_despesas) AS total, COUNT(*) AS n FROM despesas_consolidadas),
above AS (
  SELECT d.cnpj, d.razao_social, COUNT(DISTINCT d.ano, d.trimestre) AS quarters
  FROM despesas_consolidadas d
  WHERE d.valor_despesas * (SELECT n FROM stats) > (SELECT total FROM stats)
  GROUP BY d.cnpj, d.razao_social
)
SELECT (SELECT COUNT(*) FROM above WHERE quarters >= 2) AS total_operadoras,
       CAST(ROUND(total / n, 2) AS DECIMAL(15,2)) AS media_geral_despesas
FROM stats
