-- 2023 deaths with no clinic of attachment at death.
SELECT c.cert_id, c.person_id, c.facility_id, c.died_at FROM certificates c
WHERE c.kind = 2 AND CAST(c.died_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
  AND NOT EXISTS (SELECT 1 FROM registrations r WHERE r.person_id = c.person_id
      AND r.purpose_id IN (100961856, 100961855, 113772191) AND r.begin_at < c.died_at
      AND (r.end_at IS NULL OR CAST(r.end_at AS DATE) BETWEEN CAST(c.died_at AS DATE) - 5 AND DATE '2025-08-15'))
