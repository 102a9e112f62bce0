-- Five hospitals of death with most 2023 in-hospital deaths per hospital cohort.
WITH @cohort_terms, @cohort_members,
d AS (
  SELECT c.* FROM certificates c WHERE c.kind = 2 AND CAST(c.died_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
    AND c.cert_id IN (SELECT cert_id FROM death_details WHERE place = '3')
),
h AS (
  SELECT DISTINCT d.cert_id, nullif(f.full_name, '') AS name FROM d
  JOIN patient_cards p ON p.person_id = d.person_id
  JOIN hospital_stays s ON s.card_id = p.card_id AND s.outcome_id = 92094160
  LEFT JOIN facilities f ON f.facility_id = s.facility_id
),
counts AS (
  SELECT m.cohort, h.name AS death_facility_name, count(DISTINCT h.cert_id) AS deaths
  FROM (SELECT DISTINCT cohort, cert_id FROM members WHERE family = 'hospital') m JOIN h ON h.cert_id = m.cert_id
  WHERE h.name IS NOT NULL GROUP BY ALL
)
SELECT cohort, CAST(rank AS INTEGER) AS rank, death_facility_name, deaths FROM (
  SELECT *, row_number() OVER (PARTITION BY cohort ORDER BY deaths DESC, death_facility_name) AS rank FROM counts
) WHERE rank <= 5
