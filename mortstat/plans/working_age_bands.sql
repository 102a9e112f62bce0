-- 2023 working-age deaths per working-age cohort, segment and five-year band.
WITH @cohort_terms, @cohort_members, @full_years,
seg AS (
  SELECT cert_id, CASE WHEN sex = 1 AND full_years >= 16 AND full_years < 60 THEN 'men' WHEN sex = 0 AND full_years >= 16 AND full_years < 55 THEN 'women' END AS segment,
    CASE WHEN full_years < 20 THEN '16-19' ELSE CAST(full_years // 5 * 5 AS VARCHAR) || '-' || CAST(full_years // 5 * 5 + 4 AS VARCHAR) END AS band
  FROM ages WHERE kind = 2 AND CAST(died_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
)
SELECT m.cohort, s.segment, s.band, count(*) AS deaths
FROM (SELECT DISTINCT cohort, cert_id FROM members WHERE family = 'working_age') m JOIN seg s ON s.cert_id = m.cert_id
WHERE s.segment IS NOT NULL
GROUP BY ALL
