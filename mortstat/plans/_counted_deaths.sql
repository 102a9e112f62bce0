-- Deaths counted once per person and day (the greatest cert_id), with year, sex and age band.
-- Include after @full_years; living is the population with the same bands.
counted AS (
  SELECT cert_id, person_id, died_at, year(died_at) AS year, CASE WHEN sex IN (0, 1) THEN sex END AS sex,
    CASE WHEN full_years IS NULL OR full_years < 0 THEN NULL WHEN full_years = 0 THEN '0' WHEN full_years < 5 THEN '1-4'
         WHEN full_years >= 90 THEN '90+' ELSE CAST(full_years // 5 * 5 AS VARCHAR) || '-' || CAST(full_years // 5 * 5 + 4 AS VARCHAR) END AS band
  FROM ages WHERE kind = 2 AND died_at IS NOT NULL
  QUALIFY person_id IS NULL OR row_number() OVER (PARTITION BY person_id, CAST(died_at AS DATE) ORDER BY cert_id DESC) = 1
),
living AS (
  SELECT *, CASE WHEN age_from IS NULL OR age_from < 0 THEN NULL WHEN age_from = 0 THEN '0' WHEN age_from < 5 THEN '1-4'
         WHEN age_from >= 90 THEN '90+' ELSE CAST(age_from // 5 * 5 AS VARCHAR) || '-' || CAST(age_from // 5 * 5 + 4 AS VARCHAR) END AS band
  FROM population
)
