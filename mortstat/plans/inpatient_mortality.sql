-- Stays, fatal stays and their rate per hospital and year of discharge.
SELECT s.facility_id, year(s.discharged_at) AS year, f.full_name AS facility_name, count(*) AS stays,
  count(*) FILTER (WHERE s.outcome_id = 92094160) AS fatal, count(*) FILTER (WHERE s.outcome_id = 92094160) / count(*) AS rate
FROM hospital_stays s LEFT JOIN facilities f ON f.facility_id = s.facility_id
WHERE s.discharged_at IS NOT NULL
GROUP BY ALL
