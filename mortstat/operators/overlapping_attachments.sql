-- Pairs of a person's attachments whose intervals overlap.
SELECT a.person_id, a.reg_id AS reg_id_a, b.reg_id AS reg_id_b, coalesce(a.clinic_name = b.clinic_name, false) AS same_clinic
FROM registrations a JOIN registrations b ON a.person_id = b.person_id AND a.reg_id < b.reg_id
WHERE a.purpose_id IN (100961856, 100961855, 113772191) AND b.purpose_id IN (100961856, 100961855, 113772191)
  AND (b.end_at IS NULL OR a.begin_at < b.end_at) AND (a.end_at IS NULL OR b.begin_at < a.end_at)
