-- Preliminary certificates of persons without a final or replacing one, and days open.
SELECT c.cert_id, c.person_id, c.issued_at, CAST(date_diff('day', CAST(c.issued_at AS DATE), DATE '2025-08-15') AS INTEGER) AS days_open
FROM certificates c
WHERE lower(trim(c.status)) = 'предварительное' AND c.person_id IS NOT NULL
  AND c.person_id NOT IN (
    SELECT person_id FROM certificates
    WHERE person_id IS NOT NULL AND lower(trim(status)) IN ('окончательное', 'взамен предварительного', 'взамен окончательного'))
