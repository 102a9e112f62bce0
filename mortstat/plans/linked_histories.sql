-- Clinic and hospital of death per certificate over all persons linked to it.
WITH RECURSIVE @linked_groups,
members AS (SELECT DISTINCT group_id, person_id FROM person_group JOIN certificates USING (cert_id) WHERE person_id IS NOT NULL),
clinics AS (
  SELECT c.cert_id, max(r.clinic_name) AS clinic_name, max(r.clinic_name) FILTER (WHERE r.person_id = c.person_id) AS own
  FROM certificates c JOIN person_group g USING (cert_id) JOIN members m ON m.group_id = g.group_id JOIN registrations r ON r.person_id = m.person_id
  WHERE r.clinic_name <> '' AND r.purpose_id IN (100961856, 100961855, 113772191) AND r.begin_at < c.died_at
    AND (r.end_at IS NULL OR CAST(r.end_at AS DATE) BETWEEN CAST(c.died_at AS DATE) - 5 AND DATE '2025-08-15')
  GROUP BY c.cert_id
),
hospitals AS (
  SELECT p.person_id, max(f.full_name) AS name FROM hospital_stays s JOIN patient_cards p USING (card_id) JOIN facilities f USING (facility_id)
  WHERE s.outcome_id = 92094160 AND f.full_name <> '' GROUP BY p.person_id
),
together AS (SELECT group_id, count(*) AS persons, max(name) AS name FROM members LEFT JOIN hospitals USING (person_id) GROUP BY group_id)
SELECT c.cert_id, coalesce(t.persons, 0) AS persons, k.clinic_name, t.name AS death_facility_name,
  k.clinic_name IS NOT NULL AND k.own IS NULL AS clinic_recovered, t.name IS NOT NULL AND h.name IS NULL AS hospital_recovered
FROM certificates c JOIN person_group g USING (cert_id) LEFT JOIN together t USING (group_id)
LEFT JOIN clinics k ON k.cert_id = c.cert_id LEFT JOIN hospitals h ON h.person_id = c.person_id
