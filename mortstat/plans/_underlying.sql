-- Underlying category per certificate: the code of the highest slot 1-4 with a
-- non-empty trimmed upper-cased code, the greatest such code of that slot.
underlying AS (
  SELECT cert_id, substr(max(code) FILTER (WHERE slot = top_slot), 1, 3) AS underlying
  FROM (
    SELECT cert_id, slot, upper(trim(icd)) AS code, max(slot) OVER (PARTITION BY cert_id) AS top_slot
    FROM causes WHERE slot BETWEEN 1 AND 4 AND icd IS NOT NULL AND trim(icd) <> ''
  ) GROUP BY cert_id
)
