-- Deaths and persons per year, sex and demographic age band.
WITH @full_years
SELECT year(died_at) AS year, CASE WHEN sex IN (0, 1) THEN sex END AS sex,
  CASE WHEN full_years IS NULL OR full_years < 0 THEN NULL WHEN full_years = 0 THEN '0' WHEN full_years < 5 THEN '1-4'
       WHEN full_years >= 90 THEN '90+' ELSE CAST(full_years // 5 * 5 AS VARCHAR) || '-' || CAST(full_years // 5 * 5 + 4 AS VARCHAR) END AS band,
  count(*) AS deaths, count(DISTINCT person_id) AS persons
FROM ages WHERE kind = 2 AND died_at IS NOT NULL
GROUP BY ALL
