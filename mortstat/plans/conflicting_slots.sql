-- Chain slots 1-4 holding two or more different cause lines.
SELECT cert_id, slot, count(*) AS variants FROM (
  SELECT DISTINCT cert_id, slot, disease, period, icd FROM causes WHERE slot BETWEEN 1 AND 4
) GROUP BY cert_id, slot HAVING count(*) >= 2
