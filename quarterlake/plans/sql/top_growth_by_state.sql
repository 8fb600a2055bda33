WITH {stored}, {growth}
SELECT uf, CAST(posicao AS INTEGER) AS posicao, cnpj, razao_social, crescimento_percentual FROM (
  SELECT r.uf, g.cnpj, g.razao_social, g.crescimento_percentual,
    row_number() OVER (PARTITION BY r.uf ORDER BY g.crescimento_percentual DESC, g.cnpj) AS posicao
  FROM growth g JOIN operator_registry r ON g.cnpj = r.cnpj WHERE r.uf IS NOT NULL)
WHERE posicao <= 5
