-- Kind 2 certificates with two or more chain slots (1-4) of known onset, the longest onset per slot
-- in minutes, and the first slot whose onset exceeds that of the next slot below with a known onset.
WITH words AS (
  SELECT cert_id, slot, period, unnest(regexp_extract_all(lower(period), '([0-9]*) *([а-яё]+)')) AS part,
         regexp_extract(part, '[а-яё]+') AS word, regexp_replace(word, '^пол', '') AS w
  FROM (SELECT DISTINCT cert_id, slot, period FROM causes WHERE slot BETWEEN 1 AND 4)
),
parsed AS (
  SELECT cert_id, slot, period, sum(
         coalesce(try_cast(nullif(regexp_extract(part, '^[0-9]+'), '') AS DOUBLE), 1.0) * CASE WHEN w = word THEN 1 ELSE 0.5 END *
         CASE
           WHEN w = 'ч' OR w LIKE 'час%' THEN 60
           WHEN w LIKE 'мин%' THEN 1
           WHEN w LIKE 'сут%' OR w LIKE 'дн%' OR w LIKE 'ден%' THEN 1440
           WHEN w LIKE 'нед%' THEN 10080
           WHEN w LIKE 'мес%' THEN 43200
           WHEN w LIKE 'год%' OR w LIKE 'лет%' THEN 525600
         END) AS m
  FROM words GROUP BY ALL
),
per_cert AS (
  SELECT cert_id,
         max(m) FILTER (WHERE slot = 1) AS onset_1, max(m) FILTER (WHERE slot = 2) AS onset_2,
         max(m) FILTER (WHERE slot = 3) AS onset_3, max(m) FILTER (WHERE slot = 4) AS onset_4
  FROM parsed
  WHERE cert_id IN (SELECT cert_id FROM certificates WHERE kind = 2 AND died_at IS NOT NULL)
  GROUP BY cert_id
),
flagged AS (
  SELECT *,
         CAST((onset_1 IS NOT NULL)::INT + (onset_2 IS NOT NULL)::INT + (onset_3 IS NOT NULL)::INT + (onset_4 IS NOT NULL)::INT AS INTEGER) AS slots_with_onset,
         CAST(CASE
           WHEN onset_1 > coalesce(onset_2, onset_3, onset_4) THEN 1
           WHEN onset_2 > coalesce(onset_3, onset_4) THEN 2
           WHEN onset_3 > onset_4 THEN 3
         END AS INTEGER) AS first_bad_slot
  FROM per_cert
)
SELECT cert_id, onset_1, onset_2, onset_3, onset_4, slots_with_onset,
       first_bad_slot IS NOT NULL AS inconsistent, first_bad_slot
FROM flagged WHERE slots_with_onset >= 2
