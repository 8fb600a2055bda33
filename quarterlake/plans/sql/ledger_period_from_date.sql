WITH {ledger},
parsed AS (
  SELECT file_name, line_no,
    CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(d, '%Y-%m-%d')
         WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(d, '%Y-%m-%dT%H:%M:%S')
         WHEN regexp_full_match(d, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(d, '%d/%m/%Y') END AS dt,
    CASE WHEN regexp_matches(file_name, '^[0-9]T[0-9]{4}') THEN substr(file_name, 1, 1) || 'T' END AS ft,
    CASE WHEN regexp_matches(file_name, '^[0-9]T[0-9]{4}') THEN CAST(substr(file_name, 3, 4) AS INTEGER) END AS fa
  FROM (SELECT file_name, line_no, regexp_replace(data, '^\s+|\s+$', '', 'g') AS d FROM lines)
)
SELECT file_name, line_no, coalesce('Q' || CAST(quarter(dt) AS VARCHAR), 'Q1') AS trimestre_data,
  CAST(year(dt) AS INTEGER) AS ano_data,
  CASE WHEN dt IS NOT NULL AND fa IS NOT NULL THEN year(dt) = fa AND CAST(quarter(dt) AS VARCHAR) || 'T' = ft END AS agrees
FROM parsed
