-- Broken rules per clinic attachment, one row each.
SELECT reg_id, 'ends_before_begin' AS problem FROM registrations WHERE end_at < begin_at
UNION ALL SELECT reg_id, 'future_end' FROM registrations WHERE CAST(end_at AS DATE) > DATE '2025-08-15'
UNION ALL SELECT reg_id, 'no_purpose' FROM registrations WHERE purpose_id IS NULL
UNION ALL SELECT reg_id, 'no_clinic' FROM registrations WHERE clinic_name IS NULL OR regexp_full_match(clinic_name, '\s*')
UNION ALL SELECT r.reg_id, 'begins_after_death' FROM registrations r
  WHERE EXISTS (SELECT 1 FROM certificates c WHERE c.kind = 2 AND c.person_id = r.person_id AND r.begin_at > c.died_at)
UNION ALL SELECT r.reg_id, 'repeated' FROM registrations r
  WHERE EXISTS (SELECT 1 FROM registrations o WHERE o.reg_id < r.reg_id AND o.person_id IS NOT DISTINCT FROM r.person_id
     AND o.clinic_name IS NOT DISTINCT FROM r.clinic_name AND o.begin_at IS NOT DISTINCT FROM r.begin_at
     AND o.end_at IS NOT DISTINCT FROM r.end_at AND o.purpose_id IS NOT DISTINCT FROM r.purpose_id)
