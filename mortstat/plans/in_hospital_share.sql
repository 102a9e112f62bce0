-- Share of each cohort's deaths per year with a hospital place of death.
WITH @cohort_terms, @cohort_members, @distinct_members
SELECT m.cohort, year(c.died_at) AS year, count(*) AS certificates,
  count(*) FILTER (WHERE c.cert_id IN (SELECT cert_id FROM death_details WHERE place = '3')) AS in_hospital,
  count(*) FILTER (WHERE c.cert_id IN (SELECT cert_id FROM death_details WHERE place = '3')) / count(*) AS share
FROM cohort_of m JOIN certificates c ON c.cert_id = m.cert_id
WHERE c.kind = 2 AND c.died_at IS NOT NULL
GROUP BY ALL
