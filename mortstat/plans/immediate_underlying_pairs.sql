-- Immediate (slot 1) against underlying category pairs of death certificates.
WITH @underlying,
d AS (SELECT cert_id FROM certificates WHERE kind = 2),
imm AS (
  SELECT cert_id, max(substr(upper(trim(icd)), 1, 3)) AS immediate FROM causes
  WHERE slot = 1 AND icd IS NOT NULL AND trim(icd) <> '' GROUP BY cert_id
),
pairs AS (
  SELECT i.immediate, u.underlying, count(*) AS certificates
  FROM imm i JOIN underlying u ON u.cert_id = i.cert_id WHERE i.cert_id IN (SELECT cert_id FROM d) GROUP BY ALL
)
SELECT immediate, underlying, certificates, certificates / sum(certificates) OVER (PARTITION BY underlying) AS share_of_underlying FROM pairs
