WITH {stored}, {requests}, {profiles}
SELECT v.request_id, p.cnpj, p.registro_ans, p.razao_social, p.modalidade, p.uf, p.total_despesas, p.num_trimestres
FROM validated v JOIN profiles p ON replace(replace(replace(v.cnpj, '.', ''), '/', ''), '-', '') = p.cnpj
WHERE v.reason IS NULL AND v.route = 'operadora'
