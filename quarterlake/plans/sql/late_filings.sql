WITH {ledger},
files AS (
  SELECT file_name, min(received_at) AS received_at, count(*) AS num_lines,
    substr(file_name, 1, 1) || 'T' AS trimestre, CAST(substr(file_name, 3, 4) AS INTEGER) AS ano
  FROM lines WHERE regexp_matches(file_name, '^[1-4]T[0-9]{4}') GROUP BY file_name
),
ends AS (
  SELECT *, ano * 4 + CAST(substr(trimestre, 1, 1) AS INTEGER) - 1 AS o,
    CAST(timezone('UTC', received_at) AS DATE) AS received_day FROM files
),
dated AS (
  SELECT *, last_day(make_date(CAST(o // 4 AS INTEGER), CAST((o % 4 + 1) * 3 AS INTEGER), 1)) AS period_end,
    last_day(make_date(CAST((o + 2) // 4 AS INTEGER), CAST(((o + 2) % 4 + 1) * 3 AS INTEGER), 1)) AS deadline
  FROM ends
),
file_claims AS (
  SELECT file_name, count(*) AS claim_lines, CAST(round(sum(valor), 2) AS DECIMAL(20,2)) AS claims_total
  FROM claim_lines GROUP BY file_name
)
SELECT d.file_name, d.trimestre, d.ano, d.period_end, d.received_at, datediff('day', d.period_end, d.received_day) AS days_late,
  d.num_lines, coalesce(c.claim_lines, 0) AS claim_lines, CAST(coalesce(c.claims_total, 0) AS DECIMAL(20,2)) AS claims_total
FROM dated d LEFT JOIN file_claims c ON d.file_name = c.file_name
WHERE d.received_day > d.deadline
