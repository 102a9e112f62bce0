-- Hospitals whose fatal stays belong to the certificate's person, no date condition.
WITH f AS (
  SELECT c.cert_id, nullif(fa.full_name, '') AS name
  FROM certificates c
  JOIN patient_cards p ON p.person_id = c.person_id
  JOIN hospital_stays s ON s.card_id = p.card_id AND s.outcome_id = 92094160
  LEFT JOIN facilities fa ON fa.facility_id = s.facility_id
)
SELECT cert_id, name AS death_facility_name, count(*) AS n_stays FROM f GROUP BY cert_id, name
UNION ALL
SELECT cert_id, NULL, 0 FROM certificates WHERE cert_id NOT IN (SELECT cert_id FROM f)
