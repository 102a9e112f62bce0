-- Live discharges followed by the patient's death within 30 days, per hospital and year.
WITH s AS (
  SELECT h.*, p.person_id FROM hospital_stays h LEFT JOIN patient_cards p ON p.card_id = h.card_id
  WHERE h.discharged_at IS NOT NULL AND (h.outcome_id IS NULL OR h.outcome_id <> 92094160)
)
SELECT facility_id, year(discharged_at) AS year, count(*) AS discharges,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM certificates c WHERE c.kind = 2 AND c.person_id = s.person_id
      AND c.died_at > s.discharged_at AND c.died_at <= s.discharged_at + INTERVAL 720 HOUR)) AS deaths_30,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM certificates c WHERE c.kind = 2 AND c.person_id = s.person_id
      AND c.died_at > s.discharged_at AND c.died_at <= s.discharged_at + INTERVAL 720 HOUR)) / count(*) AS rate
FROM s GROUP BY ALL
