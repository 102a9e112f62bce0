-- 2023 in-hospital deaths against fatal stays of the person.
WITH d AS (
  SELECT c.* FROM certificates c WHERE c.kind = 2 AND CAST(c.died_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
    AND c.cert_id IN (SELECT cert_id FROM death_details WHERE place = '3')
),
f AS (SELECT p.person_id, s.facility_id FROM hospital_stays s JOIN patient_cards p ON p.card_id = s.card_id WHERE s.outcome_id = 92094160)
SELECT d.cert_id, d.facility_id,
  (SELECT count(*) FROM f WHERE f.person_id = d.person_id) AS fatal_stays,
  EXISTS (SELECT 1 FROM f WHERE f.person_id = d.person_id AND f.facility_id = d.facility_id) AS issuer_matches,
  CASE WHEN (SELECT count(*) FROM f WHERE f.person_id = d.person_id) = 0 THEN 'no_fatal_stay'
       WHEN NOT EXISTS (SELECT 1 FROM f WHERE f.person_id = d.person_id AND f.facility_id = d.facility_id) THEN 'other_hospital' END AS problem
FROM d
