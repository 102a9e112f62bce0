-- Death rates per cohort and year, crude and at the age structure of 2018.
WITH @cohort_terms, @cohort_members, @distinct_members, @full_years, @counted_deaths,
per_band AS (SELECT year, band, sum(persons) AS persons FROM living GROUP BY ALL),
standard AS (SELECT band, persons / sum(persons) OVER () AS share FROM per_band WHERE year = 2018 AND band IS NOT NULL),
cells AS (SELECT cohort, year, band, count(*) AS deaths FROM counted JOIN cohort_of USING (cert_id) GROUP BY ALL),
every AS (SELECT cohort, year FROM (SELECT DISTINCT cohort FROM cohort_terms), (SELECT unnest(range(2018, 2025)) AS year)),
counts AS (
  SELECT cohort, CAST(year AS INTEGER) AS year,
    coalesce((SELECT sum(deaths) FROM cells c WHERE c.cohort = e.cohort AND c.year = e.year), 0) AS deaths,
    coalesce((SELECT sum(persons) FROM per_band p WHERE p.year = e.year), 0) AS population,
    coalesce((
      SELECT sum(100000.0 * share * c.deaths / p.persons) FROM cells c JOIN per_band p USING (year, band) JOIN standard USING (band)
      WHERE c.cohort = e.cohort AND c.year = e.year), 0) AS adjusted
  FROM every e
)
SELECT cohort, year, deaths, population, 100000.0 * deaths / nullif(population, 0) AS crude_rate,
  CASE WHEN population > 0 AND (SELECT count(*) FROM standard) > 0 THEN adjusted END AS standardised_rate
FROM counts
