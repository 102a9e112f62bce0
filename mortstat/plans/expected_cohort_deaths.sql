-- Deaths per cohort and month of 2024: known at New Year, expected once late certificates are in, and counted in the end.
WITH @cohort_terms, @cohort_members, @distinct_members,
months AS (
  SELECT cert_id, issued_at < TIMESTAMP '2025-01-01' AS is_known, date_diff('month', died_at, DATE '2024-12-01') AS distance,
    greatest(0, date_diff('month', died_at, issued_at)) AS delay
  FROM certificates
  WHERE kind = 2 AND died_at IS NOT NULL AND issued_at IS NOT NULL AND lower(trim(coalesce(status, ''))) NOT LIKE 'взамен%'
),
steps AS (
  SELECT d, (SELECT count(*) FILTER (WHERE delay <= d + 1) / nullif(count(*) FILTER (WHERE delay <= d), 0) FROM months WHERE is_known AND distance >= d + 1) AS growth
  FROM range(0, (SELECT max(distance) + 1 FROM months)) t(d)
),
every AS (SELECT cohort, m FROM (SELECT DISTINCT cohort FROM cohort_terms), range(0, 12) t(m)),
counts AS (
  SELECT cohort, distance AS m, count(*) FILTER (WHERE is_known) AS known, count(*) AS final FROM months JOIN cohort_of USING (cert_id) GROUP BY ALL
)
SELECT cohort, CAST(DATE '2024-12-01' - to_months(CAST(m AS INTEGER)) AS DATE) AS month, coalesce(known, 0) AS known,
  coalesce(known, 0) * (SELECT coalesce(product(coalesce(growth, 1)), 1) FROM steps WHERE d >= m) AS expected, coalesce(final, 0) AS final
FROM every LEFT JOIN counts USING (cohort, m)
