WITH {stored},
o AS (SELECT cnpj, ano * 4 + CAST(substr(trimestre, 1, 1) AS INTEGER) - 1 AS q FROM current_facts),
span AS (SELECT cnpj, min(q) AS lo, max(q) AS hi FROM o GROUP BY cnpj),
allq AS (SELECT cnpj, unnest(range(lo, hi + 1)) AS q FROM span),
miss AS (SELECT a.cnpj, a.q FROM allq a ANTI JOIN o ON a.cnpj = o.cnpj AND a.q = o.q)
SELECT cnpj, count(*) AS num_missing,
  list(CAST(q // 4 AS VARCHAR) || CAST(q % 4 + 1 AS VARCHAR) || 'T' ORDER BY q) AS missing
FROM miss GROUP BY cnpj
