-- Members of each cohort of 2023 deaths under the catalog as written and as corrected.
WITH @cohort_terms,
deaths AS (SELECT cert_id FROM certificates WHERE kind = 2 AND CAST(died_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'),
fixed_terms AS (
  SELECT family, cohort, CASE kind WHEN 'row_prefix' THEN 'prefix' ELSE kind END AS kind, replace(lo, '%', '') AS lo, hi FROM cohort_terms
),
match(variant, family, cohort, cert_id) AS (
  SELECT DISTINCT 'ref', t.family, t.cohort, c1.cert_id FROM causes c1 JOIN cohort_terms t ON
       (t.kind = 'exact' AND c1.slot IN (1, 2, 3) AND c1.icd = t.lo)
    OR (t.kind = 'prefix' AND c1.slot IN (1, 2, 3) AND starts_with(c1.icd, t.lo))
    OR (t.kind = 'range' AND c1.slot IN (1, 2, 3) AND c1.icd >= t.lo AND c1.icd < t.hi)
    OR (t.kind = 'row_prefix' AND starts_with(c1.icd, t.lo) AND EXISTS (SELECT 1 FROM causes c2 WHERE c2.cert_id = c1.cert_id AND c2.slot IN (1, 2, 3)))
  WHERE c1.cert_id IN (SELECT cert_id FROM deaths)
  UNION ALL
  SELECT DISTINCT 'cor', t.family, t.cohort, c1.cert_id FROM causes c1 JOIN fixed_terms t ON c1.slot IN (1, 2, 3) AND (
       (t.kind = 'exact' AND c1.icd = t.lo) OR (t.kind = 'prefix' AND starts_with(c1.icd, t.lo))
    OR (t.kind = 'range' AND c1.icd >= t.lo AND c1.icd < t.hi))
  WHERE c1.cert_id IN (SELECT cert_id FROM deaths)
),
per AS (
  SELECT family, cohort, cert_id, bool_or(variant = 'ref') AS r, bool_or(variant = 'cor') AS c FROM match GROUP BY ALL
),
cohorts AS (SELECT DISTINCT family, cohort FROM cohort_terms)
SELECT k.family, k.cohort,
  count(*) FILTER (WHERE r) AS reference, count(*) FILTER (WHERE c) AS corrected,
  count(*) FILTER (WHERE r AND NOT c) AS only_reference, count(*) FILTER (WHERE c AND NOT r) AS only_corrected
FROM cohorts k LEFT JOIN per p ON p.family = k.family AND p.cohort = k.cohort
GROUP BY k.family, k.cohort
