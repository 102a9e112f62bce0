-- Perinatal death certificates per certifying facility and year.
SELECT c.facility_id, year(c.died_at) AS year, f.full_name AS facility_name, count(*) AS deaths, count(DISTINCT c.person_id) AS persons
FROM certificates c LEFT JOIN facilities f ON f.facility_id = c.facility_id
WHERE c.kind = 3 AND c.died_at IS NOT NULL
GROUP BY ALL
