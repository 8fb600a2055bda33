stats AS (SELECT sum(valor_despesas) AS t, count(*) AS n FROM current_facts),
above AS (
  SELECT cnpj, razao_social, count(DISTINCT (ano, trimestre)) AS trimestres_acima_media
  FROM current_facts, stats WHERE valor_despesas * n > t GROUP BY cnpj, razao_social
  HAVING count(DISTINCT (ano, trimestre)) >= 2
)
