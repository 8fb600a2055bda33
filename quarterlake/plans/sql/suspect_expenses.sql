WITH {stored},
ranked AS (
  SELECT cnpj, valor_despesas, row_number() OVER (PARTITION BY cnpj ORDER BY valor_despesas) AS place,
         count(*) OVER (PARTITION BY cnpj) AS n FROM current_facts
),
middles AS (
  SELECT cnpj, CASE WHEN count(*) = 1 THEN 2 * sum(valor_despesas) ELSE sum(valor_despesas) END AS twice
  FROM ranked WHERE n >= 4 AND place IN ((n + 1) // 2, n // 2 + 1) GROUP BY cnpj
)
SELECT id, cnpj, ano, trimestre, valor_despesas, CAST(twice * 0.5 AS DECIMAL(16,3)) AS mediana,
       CAST(valor_despesas AS DOUBLE) * 2 / CAST(twice AS DOUBLE) AS ratio
FROM current_facts JOIN middles USING (cnpj)
WHERE 2 * valor_despesas >= 3 * twice OR 2 * 3 * valor_despesas <= twice
