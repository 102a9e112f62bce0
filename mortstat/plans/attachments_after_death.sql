-- Clinic attachments that run on after the person's death, and what becomes of them.
WITH deaths AS (
  SELECT person_id, died_at FROM certificates
  WHERE kind = 2 AND person_id IS NOT NULL AND died_at <= TIMESTAMP '2025-08-15 12:00' AND NOT (surname IS NULL AND born_at IS NULL)
  QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY issued_at DESC NULLS LAST, cert_id DESC) = 1
), late AS (
  SELECT r.*, died_at, begin_at >= died_at AS is_void,
    (SELECT count(*) FROM range(CAST(begin_at AS DATE), least(coalesce(CAST(end_at AS DATE), DATE '2025-08-15'), DATE '2025-08-15') + INTERVAL 1 DAY, INTERVAL 1 DAY) d(day)
     WHERE d.day > CAST(died_at AS DATE)) AS excess
  FROM registrations r JOIN deaths USING (person_id)
  WHERE end_at IS NULL OR CAST(end_at AS DATE) > CAST(died_at AS DATE)
)
SELECT reg_id, person_id, clinic_name, died_at, CASE WHEN is_void THEN 'void' ELSE 'close' END AS action,
  end_at AS old_end_at, CASE WHEN NOT is_void THEN died_at END AS new_end_at, CAST(excess AS INTEGER) AS excess_days
FROM late
