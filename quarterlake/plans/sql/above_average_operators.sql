WITH {stored}, {above}
SELECT (SELECT count(*) FROM above) AS total_operadoras,
  CASE WHEN n > 0 THEN CAST(CAST((CAST(t * 100 AS HUGEINT) * 2 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(15,2)) END
    AS media_geral_despesas
FROM stats
