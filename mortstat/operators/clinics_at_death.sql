-- Clinics of attachment at death (five days of grace after closing, ends up to as_of).
WITH m AS (
  SELECT c.cert_id, r.clinic_name
  FROM certificates c JOIN registrations r ON r.person_id = c.person_id
  WHERE r.purpose_id IN (100961856, 100961855, 113772191) AND r.begin_at < c.died_at
    AND (r.end_at IS NULL OR CAST(r.end_at AS DATE) BETWEEN CAST(c.died_at AS DATE) - 5 AND DATE '2025-08-15')
)
SELECT cert_id, clinic_name, count(*) AS n_registrations FROM m GROUP BY cert_id, clinic_name
UNION ALL
SELECT cert_id, NULL, 0 FROM certificates WHERE cert_id NOT IN (SELECT cert_id FROM m)
