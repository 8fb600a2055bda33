WITH {ledger}
SELECT cd_conta_contabil, CAST(round(sum(valor), 2) AS DECIMAL(20,2)) AS total, count(*) AS num_lines,
       count(DISTINCT reg_ans) AS num_operadores, count(DISTINCT descricao) AS num_descricoes
FROM claim_lines GROUP BY cd_conta_contabil
