-- Broken rules per inpatient stay, one row each.
WITH s AS (
  SELECT h.*, p.person_id, p.card_id IS NOT NULL AS card_known,
         h.facility_id IN (SELECT facility_id FROM facilities) AS fac_known,
         (SELECT min(c.died_at) FROM certificates c WHERE c.person_id = p.person_id) AS first_death
  FROM hospital_stays h LEFT JOIN patient_cards p ON p.card_id = h.card_id
)
SELECT stay_id, 'discharged_before_admitted' AS problem FROM s WHERE discharged_at < admitted_at
UNION ALL SELECT stay_id, 'no_outcome' FROM s WHERE outcome_id IS NULL
UNION ALL SELECT stay_id, 'no_facility' FROM s WHERE facility_id IS NULL OR NOT fac_known
UNION ALL SELECT stay_id, 'unknown_card' FROM s WHERE NOT card_known
UNION ALL SELECT stay_id, 'admitted_after_death' FROM s WHERE person_id IS NOT NULL AND admitted_at > first_death
UNION ALL SELECT stay_id, 'second_fatal_stay' FROM s
  WHERE outcome_id = 92094160 AND person_id IS NOT NULL
    AND EXISTS (SELECT 1 FROM s o WHERE o.person_id = s.person_id AND o.outcome_id = 92094160 AND o.stay_id < s.stay_id)
