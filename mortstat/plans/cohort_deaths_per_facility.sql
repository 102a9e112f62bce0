-- Certificates per cohort, year of death and certifying facility.
WITH @cohort_terms, @cohort_members, @distinct_members
SELECT m.cohort, year(c.died_at) AS year, c.facility_id, f.full_name AS facility_name, count(*) AS certificates
FROM cohort_of m JOIN certificates c ON c.cert_id = m.cert_id LEFT JOIN facilities f ON f.facility_id = c.facility_id
WHERE c.kind = 2 AND c.died_at IS NOT NULL
GROUP BY ALL
