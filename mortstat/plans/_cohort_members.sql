-- Members (family, cohort, cert_id, only_outer) of every cohort of cohort_terms,
-- over certificates that exist: a slot 1-3 line matching a term, or an
-- outer-row line (any slot) matching a row_prefix term when the certificate
-- has some slot 1-3 line.
member_rows AS (
  SELECT DISTINCT t.family, t.cohort, c1.cert_id, t.kind = 'row_prefix' AS by_outer
  FROM causes c1
  JOIN cohort_terms t ON
       (t.kind = 'exact' AND c1.slot IN (1, 2, 3) AND c1.icd = t.lo)
    OR (t.kind = 'prefix' AND c1.slot IN (1, 2, 3) AND starts_with(c1.icd, t.lo))
    OR (t.kind = 'range' AND c1.slot IN (1, 2, 3) AND c1.icd >= t.lo AND c1.icd < t.hi)
    OR (t.kind = 'row_prefix' AND starts_with(c1.icd, t.lo)
        AND EXISTS (SELECT 1 FROM causes c2 WHERE c2.cert_id = c1.cert_id AND c2.slot IN (1, 2, 3)))
  WHERE c1.cert_id IN (SELECT cert_id FROM certificates)
),
members AS (
  SELECT family, cohort, cert_id, bool_and(by_outer) AS only_outer FROM member_rows GROUP BY family, cohort, cert_id
)
