WITH {stored}
SELECT id, cnpj, trimestre, ano, valor_despesas, posicao, CAST(ceil(posicao / 10) AS BIGINT) AS pagina FROM (
  SELECT *, row_number() OVER (PARTITION BY cnpj ORDER BY ano DESC, trimestre DESC) AS posicao FROM current_facts)
