WITH RECURSIVE {ledger},
keyed AS (SELECT key, cnpj_digits FROM (
  SELECT CASE WHEN kk3 IN ('', 'nan') THEN NULL ELSE kk3 END AS key, cnpj_digits FROM (
    SELECT *, CASE WHEN regexp_full_match(kk2, '[0-9]+') THEN
                CASE WHEN ltrim(kk2, '0') = '' THEN '0' ELSE ltrim(kk2, '0') END ELSE kk2 END AS kk3
    FROM (SELECT *, regexp_replace(regexp_replace(registro_operadora, '^\s+|\s+$', '', 'g'),
                                   '^([0-9]+)\.0$', '\1') AS kk2 FROM reg_digits))) WHERE key IS NOT NULL),
edges AS (SELECT DISTINCT key, cnpj_digits AS c FROM keyed WHERE regexp_full_match(cnpj_digits, '[0-9]{14}')),
kk AS (SELECT DISTINCT a.key AS k1, b.key AS k2 FROM edges a JOIN edges b ON a.c = b.c),
reach(k, r) AS (
  SELECT DISTINCT key, key FROM keyed
  UNION SELECT reach.k, kk.k2 FROM reach JOIN kk ON reach.r = kk.k1
),
groups AS (SELECT k, min(r) AS group_id FROM reach GROUP BY k),
sizes AS (
  SELECT g.group_id, count(*) AS num_keys,
    (SELECT count(DISTINCT e.c) FROM edges e JOIN groups g2 ON e.key = g2.k WHERE g2.group_id = g.group_id) AS num_cnpjs
  FROM groups g GROUP BY g.group_id
)
SELECT g.k AS reg_ans, g.group_id, s.num_keys, s.num_cnpjs FROM groups g JOIN sizes s ON g.group_id = s.group_id
