WITH filings AS (
  SELECT DISTINCT CAST(substr(file_name, 3, 4) AS INTEGER) AS ano, left(file_name, 2) AS trimestre, CASE WHEN regexp_full_match(key, '[0-9]+') THEN coalesce(nullif(ltrim(key, '0'), ''), '0') ELSE key END AS reg_ans
  FROM (SELECT file_name, regexp_replace(regexp_replace(reg_ans, '^\s+|\s+$', '', 'g'), '^([0-9]+)\.0$', '\1') AS key FROM ledger_lines WHERE regexp_matches(file_name, '^[1-4]T[0-9]{4}'))
),
quarters AS (
  SELECT ano, trimestre, max(file_date) AS file_date
  FROM (SELECT DISTINCT ano, trimestre, last_day(make_date(ano, CAST(left(trimestre, 1) AS INTEGER) * 3, 1)) AS ends FROM filings)
  JOIN (SELECT DISTINCT file_date FROM registry_snapshots) ON file_date <= ends GROUP BY ALL
),
listed AS (
  SELECT file_date, razao_social, CASE WHEN regexp_full_match(key, '[0-9]+') THEN coalesce(nullif(ltrim(key, '0'), ''), '0') ELSE key END AS reg_ans
  FROM (SELECT *, regexp_replace(regexp_replace(registro_operadora, '^\s+|\s+$', '', 'g'), '^([0-9]+)\.0$', '\1') AS key FROM registry_snapshots) WHERE key NOT IN ('', 'nan')
  QUALIFY row_number() OVER (PARTITION BY file_date, reg_ans ORDER BY line_id) = 1
)
SELECT q.ano, q.trimestre, l.reg_ans, q.file_date, l.razao_social,
       (SELECT max(f.ano || f.trimestre) FROM filings f WHERE f.reg_ans = l.reg_ans AND f.ano || f.trimestre < q.ano || q.trimestre) AS last_filed
FROM quarters q JOIN listed l USING (file_date)
WHERE NOT EXISTS (SELECT 1 FROM filings f WHERE f.reg_ans = l.reg_ans AND f.ano = q.ano AND f.trimestre = q.trimestre)
