-- Fatal stays without a death certificate for their person.
SELECT s.stay_id, s.card_id, p.person_id, s.facility_id, s.discharged_at
FROM hospital_stays s LEFT JOIN patient_cards p ON p.card_id = s.card_id
WHERE s.outcome_id = 92094160
  AND (p.person_id IS NULL OR p.person_id NOT IN (SELECT person_id FROM certificates WHERE person_id IS NOT NULL))
