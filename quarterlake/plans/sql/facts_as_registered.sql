WITH {stored},
files AS (SELECT DISTINCT file_date FROM registry_snapshots),
quarters AS (
  SELECT ano, trimestre, max(file_date) AS file_date
  FROM (SELECT DISTINCT ano, trimestre, last_day(make_date(ano, CAST(left(trimestre, 1) AS INTEGER) * 3, 1)) AS ends FROM current_facts)
  JOIN files ON file_date <= ends GROUP BY ALL
),
listed AS (
  SELECT *, regexp_replace(cnpj, '[^0-9]', '', 'g') AS digits FROM registry_snapshots
  QUALIFY row_number() OVER (PARTITION BY file_date, digits ORDER BY line_id) = 1
)
SELECT c.id, c.cnpj, c.ano, c.trimestre, c.valor_despesas, q.file_date, l.line_id IS NOT NULL AS listed,
       l.razao_social, l.modalidade, nullif(upper(trim(l.uf)), '') AS uf
FROM current_facts c LEFT JOIN quarters q USING (ano, trimestre)
LEFT JOIN listed l ON l.file_date = q.file_date AND l.digits = c.cnpj
