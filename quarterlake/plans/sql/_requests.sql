validated AS (
  SELECT request_id, route, search, uf, cnpj, page, page_limit,
    CASE WHEN route IS NULL OR route NOT IN ('operadoras', 'operadora', 'despesas', 'estatisticas') THEN 'route'
         WHEN route IN ('operadora', 'despesas') AND cnpj IS NULL THEN 'cnpj'
         WHEN route IN ('operadoras', 'despesas') AND page < 1 THEN 'page'
         WHEN route IN ('operadoras', 'despesas') AND NOT (page_limit BETWEEN 1 AND 100) THEN 'page_limit' END AS reason
  FROM (SELECT request_id, route, search, uf, cnpj, coalesce(page, 1) AS page, coalesce(page_limit, 10) AS page_limit
        FROM search_requests)
),
list_reqs AS (
  SELECT request_id, page, page_limit,
    CASE WHEN search <> '' THEN regexp_replace(search, '(\\[%_\\])|\\([^%_\\])', '\1\2', 'g') END AS s,
    CASE WHEN uf <> '' THEN upper(uf) END AS u,
    (CAST(page AS BIGINT) - 1) * page_limit + 1 AS lo, CAST(page AS BIGINT) * page_limit AS hi
  FROM validated WHERE reason IS NULL AND route = 'operadoras'
),
matches AS (
  SELECT q.request_id, r.cnpj, r.razao_social, r.registro_ans, r.modalidade, r.uf, q.lo, q.hi
  FROM list_reqs q JOIN operator_registry r
    ON (q.u IS NULL OR r.uf = q.u)
   AND (q.s IS NULL OR r.razao_social ILIKE '%' || q.s || '%' ESCAPE '\' OR r.cnpj LIKE '%' || q.s || '%' ESCAPE '\')
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY razao_social ASC NULLS LAST, cnpj) AS pos FROM matches
),
history_reqs AS (
  SELECT request_id, page, page_limit, replace(replace(replace(cnpj, '.', ''), '/', ''), '-', '') AS cnpj,
    (CAST(page AS BIGINT) - 1) * page_limit + 1 AS lo, CAST(page AS BIGINT) * page_limit AS hi
  FROM validated WHERE reason IS NULL AND route = 'despesas'
    AND replace(replace(replace(cnpj, '.', ''), '/', ''), '-', '') IN (SELECT cnpj FROM operator_registry)
),
positions AS (
  SELECT *, row_number() OVER (PARTITION BY cnpj ORDER BY ano DESC, trimestre DESC) AS p FROM current_facts
),
history_rows AS (
  SELECT q.request_id, CAST(p.p - q.lo + 1 AS INTEGER) AS posicao, p.id, p.cnpj, p.razao_social, p.trimestre,
    p.ano, p.valor_despesas
  FROM history_reqs q JOIN positions p ON q.cnpj = p.cnpj AND p.p BETWEEN q.lo AND q.hi
)
