-- 2023 deaths shared by each pair of cohorts (a <= b).
WITH @cohort_terms, @cohort_members, @distinct_members,
d AS (SELECT m.* FROM cohort_of m JOIN certificates c ON c.cert_id = m.cert_id
      WHERE c.kind = 2 AND CAST(c.died_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-12-31')
SELECT a.cohort AS cohort_a, b.cohort AS cohort_b, count(*) AS shared
FROM d a JOIN d b ON a.cert_id = b.cert_id AND a.cohort <= b.cohort
GROUP BY ALL
