-- The latest-issued certificate per person (ties: greater id), with the person's certificate count.
SELECT person_id, cert_id AS current_cert_id, status AS current_status, died_at AS current_died_at, n AS certificates
FROM (
  SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY issued_at DESC NULLS LAST, cert_id DESC) AS rn,
         count(*) OVER (PARTITION BY person_id) AS n
  FROM certificates WHERE person_id IS NOT NULL
) WHERE rn = 1
