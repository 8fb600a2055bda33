WITH {stored}, {states},
top AS (
  SELECT CAST(row_number() OVER (ORDER BY total_despesas DESC, cnpj, razao_social) AS INTEGER) AS posicao, *
  FROM (SELECT cnpj, razao_social, CAST(sum(valor_despesas) AS DECIMAL(20,2)) AS total_despesas
        FROM current_facts GROUP BY cnpj, razao_social ORDER BY total_despesas DESC, cnpj, razao_social LIMIT 5)
),
top_uf AS (SELECT t.*, r.uf FROM top t LEFT JOIN operator_registry r ON t.cnpj = r.cnpj),
shares AS (
  SELECT uf, CAST(t AS DECIMAL(20,2)) AS total_despesas, num_operadoras,
    CASE WHEN g > 0 THEN CAST((CAST(t * 100 AS HUGEINT) * 20000 + CAST(g * 100 AS HUGEINT)) // (2 * CAST(g * 100 AS HUGEINT)) AS DOUBLE) / 100
         ELSE 0.0 END AS percentual
  FROM states, grand
)
SELECT
  {'total_operadoras': (SELECT count(*) FROM operator_registry),
   'total_despesas': (SELECT CAST(coalesce(sum(valor_despesas), 0) AS DECIMAL(20,2)) FROM current_facts),
   'media_despesas': (SELECT coalesce(CAST(sum(valor_despesas) AS DOUBLE) / nullif(count(*), 0), 0.0) FROM current_facts),
   'total_registros': (SELECT count(*) FROM current_facts)} AS gerais,
  coalesce((SELECT list({'posicao': posicao, 'cnpj': cnpj, 'razao_social': razao_social,
                         'total_despesas': total_despesas, 'uf': uf} ORDER BY posicao) FROM top_uf), []) AS top_operadoras,
  coalesce((SELECT list({'uf': uf, 'total_despesas': total_despesas, 'num_operadoras': num_operadoras,
                         'percentual': percentual} ORDER BY total_despesas DESC, uf) FROM shares), []) AS distribuicao_uf
