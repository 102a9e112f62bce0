-- Cause lines with their codes repaired.
WITH typed AS (
  SELECT *, coalesce(regexp_full_match(icd, '[A-Z][0-9]{2}(\.[0-9])?'), FALSE) AS valid,
    regexp_replace(replace(translate(upper(regexp_replace(icd, '^\s+|\s+$', '', 'g')), 'АВЕКМНОРСТУХІ', 'ABEKMHOPCTYXI'), ',', '.'), '[*+]$', '') AS code
  FROM causes
),
dotted AS (SELECT *, regexp_replace(code, '^([A-Z][0-9]{2})([0-9])$', '\1.\2') AS made FROM typed)
SELECT cert_id, slot, disease, period, icd,
  CASE WHEN valid THEN icd WHEN regexp_full_match(made, '[A-Z][0-9]{2}(\.[0-9])?') THEN made END AS repaired_icd,
  CASE WHEN valid THEN 'valid' WHEN icd IS NULL OR regexp_full_match(icd, '\s*') THEN 'missing' WHEN repaired_icd IS NOT NULL THEN 'repaired' ELSE 'unrepairable' END AS outcome
FROM dotted
