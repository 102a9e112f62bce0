-- ICD-10 categories per chain slot over all cause lines.
SELECT slot, CASE WHEN icd IS NULL OR trim(icd) = '' THEN NULL ELSE substr(upper(trim(icd)), 1, 3) END AS category,
  count(*) AS cause_rows, count(DISTINCT cert_id) AS certificates
FROM causes WHERE slot BETWEEN 1 AND 5
GROUP BY ALL
