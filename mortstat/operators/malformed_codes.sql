-- Cause lines with a code that is not a well-formed ICD-10 code, with the first reason that applies.
SELECT cert_id, slot, icd,
  CASE WHEN icd IS NULL OR icd = '' THEN 'missing'
       WHEN regexp_matches(icd, '^\s|\s$') THEN 'blank'
       WHEN regexp_matches(icd, '[^\x00-\x7F]') THEN 'non_latin'
       WHEN regexp_matches(icd, '[a-z]') THEN 'lower_case'
       WHEN regexp_full_match(icd, '[A-Z][0-9]{3}') THEN 'no_dot'
       ELSE 'other' END AS reason,
  count(*) AS n_rows
FROM causes
WHERE icd IS NULL OR NOT regexp_full_match(icd, '[A-Z][0-9]{2}(\.[0-9])?')
GROUP BY cert_id, slot, icd
