-- Certificates and distinct persons per cohort and month of death.
WITH @cohort_terms, @cohort_members, @distinct_members
SELECT m.cohort, CAST(date_trunc('month', c.died_at) AS DATE) AS month, count(*) AS certificates, count(DISTINCT c.person_id) AS persons
FROM cohort_of m JOIN certificates c ON c.cert_id = m.cert_id
WHERE c.kind = 2 AND c.died_at IS NOT NULL
GROUP BY ALL
