WITH {ledger}, {facts},
ledger_side AS (
  SELECT cnpj, ano, trimestre, CAST(sum(valor_despesas) AS DECIMAL(20,2)) AS ledger_value
  FROM consolidated WHERE trimestre IS NOT NULL AND ano IS NOT NULL GROUP BY ALL
),
stored_side AS (
  SELECT cnpj, ano, trimestre, valor_despesas AS stored_value FROM current_facts
  WHERE (ano, trimestre) IN (SELECT (ano, trimestre) FROM ledger_side)
)
SELECT coalesce(s.cnpj, l.cnpj) AS cnpj, coalesce(s.ano, l.ano) AS ano, coalesce(s.trimestre, l.trimestre) AS trimestre,
  s.stored_value, l.ledger_value,
  CASE WHEN s.stored_value IS NULL THEN 'new' WHEN l.ledger_value IS NULL THEN 'missing'
       WHEN s.stored_value <> l.ledger_value THEN 'changed' ELSE 'same' END AS status
FROM stored_side s FULL OUTER JOIN ledger_side l ON s.cnpj = l.cnpj AND s.ano = l.ano AND s.trimestre = l.trimestre
