WITH {stored}, {requests}
SELECT request_id, CAST(pos - lo + 1 AS INTEGER) AS posicao, cnpj, razao_social, registro_ans, modalidade, uf
FROM ranked WHERE pos BETWEEN lo AND hi
