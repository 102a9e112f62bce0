-- 2023 working-age deaths per clinic at death, working-age cohort and segment.
WITH @cohort_terms, @cohort_members, @full_years,
seg AS (
  SELECT cert_id, person_id, died_at, CASE WHEN sex = 1 AND full_years >= 16 AND full_years < 60 THEN 'men' WHEN sex = 0 AND full_years >= 16 AND full_years < 55 THEN 'women' END AS segment
  FROM ages WHERE kind = 2 AND CAST(died_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
),
clinic AS (
  SELECT DISTINCT s.cert_id, r.clinic_name FROM seg s JOIN registrations r ON r.person_id = s.person_id
  WHERE r.purpose_id IN (100961856, 100961855, 113772191) AND r.begin_at < s.died_at
    AND (r.end_at IS NULL OR CAST(r.end_at AS DATE) BETWEEN CAST(s.died_at AS DATE) - 5 AND DATE '2025-08-15')
    AND r.clinic_name IS NOT NULL
)
SELECT k.clinic_name, m.cohort, s.segment, count(DISTINCT s.cert_id) AS deaths
FROM (SELECT DISTINCT cohort, cert_id FROM members WHERE family = 'working_age') m
JOIN seg s ON s.cert_id = m.cert_id JOIN clinic k ON k.cert_id = s.cert_id
WHERE s.segment IS NOT NULL
GROUP BY ALL
