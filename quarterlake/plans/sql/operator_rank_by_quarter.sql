WITH {stored}
SELECT ano, trimestre, CAST(posicao AS INTEGER) AS posicao, cnpj, razao_social, valor_despesas FROM (
  SELECT *, row_number() OVER (PARTITION BY ano, trimestre ORDER BY valor_despesas DESC, cnpj) AS posicao
  FROM current_facts) WHERE posicao <= 10
