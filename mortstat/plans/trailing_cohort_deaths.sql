-- Monthly deaths per cohort, 2018-2024, with the trailing twelve-month total.
WITH @cohort_terms, @cohort_members, @distinct_members,
names AS (SELECT DISTINCT cohort FROM cohort_terms),
months AS (SELECT CAST(range AS DATE) AS month FROM range(DATE '2018-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)),
counts AS (
  SELECT m.cohort, CAST(date_trunc('month', c.died_at) AS DATE) AS month, count(*) AS deaths
  FROM cohort_of m JOIN certificates c ON c.cert_id = m.cert_id WHERE c.kind = 2 AND c.died_at IS NOT NULL GROUP BY ALL
),
grid AS (SELECT n.cohort, mo.month, coalesce(k.deaths, 0) AS deaths FROM names n CROSS JOIN months mo LEFT JOIN counts k ON k.cohort = n.cohort AND k.month = mo.month)
SELECT cohort, month, deaths, sum(deaths) OVER (PARTITION BY cohort ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS trailing_12
FROM grid
