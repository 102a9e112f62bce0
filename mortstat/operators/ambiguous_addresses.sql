-- Certificates with two or more valid addresses of one kind on the day of death.
SELECT c.cert_id, a.is_actual, count(*) AS valid,
  count(DISTINCT nullif(CASE WHEN a.is_actual = 0 THEN a.short_text ELSE a.full_text END, '')) AS distinct_texts
FROM certificates c JOIN addresses a ON a.person_id = c.person_id
WHERE c.died_at IS NOT NULL
  AND (a.begin_at IS NULL OR CAST(a.begin_at AS DATE) <= CAST(c.died_at AS DATE))
  AND (a.end_at IS NULL OR CAST(a.end_at AS DATE) >= CAST(c.died_at AS DATE))
  AND a.is_actual IN (0, 1)
GROUP BY c.cert_id, a.is_actual
HAVING count(*) >= 2
