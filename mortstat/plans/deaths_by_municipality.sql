-- Deaths per cohort, year of death and municipality (third part of the full text, lower-cased,
-- blanks collapsed) of the actual address valid on the day of death; null without one.
WITH @cohort_terms, @cohort_members, @distinct_members,
deaths AS (SELECT * FROM certificates WHERE kind = 2 AND died_at IS NOT NULL),
residence AS (
  SELECT d.cert_id,
    nullif((SELECT a.full_text FROM addresses a
             WHERE a.person_id = d.person_id AND a.is_actual = 1
               AND (a.begin_at IS NULL OR CAST(a.begin_at AS DATE) <= CAST(d.died_at AS DATE))
               AND (a.end_at IS NULL OR CAST(a.end_at AS DATE) >= CAST(d.died_at AS DATE))
             ORDER BY a.begin_at DESC NULLS LAST, a.full_text DESC NULLS LAST LIMIT 1), '') AS full_text
  FROM deaths d
)
SELECT m.cohort, CAST(year(d.died_at) AS INTEGER) AS year,
       nullif(lower(trim(regexp_replace(split_part(r.full_text, ',', 3), '\s+', ' ', 'g'))), '') AS municipality,
       count(*) AS deaths
FROM cohort_of m JOIN deaths d ON d.cert_id = m.cert_id LEFT JOIN residence r ON r.cert_id = d.cert_id
GROUP BY ALL
