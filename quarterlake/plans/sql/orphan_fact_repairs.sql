WITH {stored},
names AS (
  SELECT cnpj, nullif(trim(regexp_replace(upper(strip_accents(razao_social)), '[^\p{L}\p{Nd}]+', ' ', 'g')), '') AS name FROM operator_registry
),
orphans AS (
  SELECT id, cnpj, nullif(trim(regexp_replace(upper(strip_accents(razao_social)), '[^\p{L}\p{Nd}]+', ' ', 'g')), '') AS name
  FROM expense_facts WHERE cnpj NOT IN (SELECT cnpj FROM operator_registry)
),
padded AS (SELECT o.id, r.cnpj AS found FROM orphans o JOIN names r
  ON regexp_full_match(o.cnpj, '[0-9]{1,13}') AND r.cnpj = lpad(o.cnpj, 14, '0')),
branches AS (SELECT o.id, min(r.cnpj) AS found FROM orphans o JOIN names r
  ON regexp_full_match(o.cnpj, '[0-9]{14}') AND left(r.cnpj, 8) = left(o.cnpj, 8) GROUP BY o.id HAVING count(*) = 1),
named AS (SELECT o.id, min(r.cnpj) AS found FROM orphans o JOIN names r USING (name) GROUP BY o.id HAVING count(*) = 1)
SELECT o.id, o.cnpj, coalesce(p.found, b.found, n.found) AS repaired_cnpj,
       CASE WHEN p.found IS NOT NULL THEN 'zeros' WHEN b.found IS NOT NULL THEN 'company' WHEN n.found IS NOT NULL THEN 'name' END AS rule
FROM orphans o LEFT JOIN padded p USING (id) LEFT JOIN branches b USING (id) LEFT JOIN named n USING (id)
