-- 2023 deaths per cohort and month against the 2018-2019 mean of the same month.
WITH @cohort_terms, @cohort_members, @distinct_members,
names AS (SELECT DISTINCT cohort FROM cohort_terms),
moy AS (SELECT range AS month_of_year FROM range(1, 13)),
counts AS (
  SELECT m.cohort, month(c.died_at) AS month_of_year,
    count(*) FILTER (WHERE year(c.died_at) = 2023) AS d23, count(*) FILTER (WHERE year(c.died_at) IN (2018, 2019)) AS base
  FROM cohort_of m JOIN certificates c ON c.cert_id = m.cert_id WHERE c.kind = 2 AND c.died_at IS NOT NULL GROUP BY ALL
)
SELECT n.cohort, CAST(y.month_of_year AS INTEGER) AS month_of_year, coalesce(k.d23, 0) AS deaths_2023, coalesce(k.base, 0) / 2.0 AS baseline,
  coalesce(k.d23, 0) - coalesce(k.base, 0) / 2.0 AS excess
FROM names n CROSS JOIN moy y LEFT JOIN counts k ON k.cohort = n.cohort AND k.month_of_year = y.month_of_year
