-- Groups of two or more linked certificates: the first-issued and last-issued certificate
-- (issue time ascending / descending, nulls last, then cert_id) and their underlying categories.
-- Unidentified bodies are left out.
WITH RECURSIVE certificates AS (SELECT * FROM main.certificates WHERE surname IS NOT NULL OR born_at IS NOT NULL),
@linked_groups, @underlying,
members AS (
  SELECT g.group_id, c.cert_id, c.issued_at, u.underlying
  FROM person_group g JOIN certificates c ON c.cert_id = g.cert_id LEFT JOIN underlying u ON u.cert_id = c.cert_id
  WHERE g.group_size >= 2
),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY group_id ORDER BY issued_at ASC NULLS LAST, cert_id ASC) AS first_rank,
         row_number() OVER (PARTITION BY group_id ORDER BY issued_at DESC NULLS LAST, cert_id DESC) AS last_rank,
         count(*) OVER (PARTITION BY group_id) AS certificates
  FROM members
)
SELECT f.group_id, f.certificates, f.cert_id AS first_cert_id, l.cert_id AS last_cert_id,
       f.underlying AS first_underlying, l.underlying AS last_underlying,
       f.underlying IS DISTINCT FROM l.underlying AS underlying_changed
FROM ranked f JOIN ranked l ON l.group_id = f.group_id AND l.last_rank = 1
WHERE f.first_rank = 1
