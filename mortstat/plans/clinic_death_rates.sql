-- Deaths per 1,000 persons attached to each clinic on 1 July, 2019-2024.
WITH years AS (SELECT range AS year FROM range(2019, 2025)),
att AS (
  SELECT DISTINCT r.clinic_name, y.year, r.person_id FROM registrations r CROSS JOIN years y
  WHERE r.purpose_id IN (100961856, 100961855, 113772191) AND r.clinic_name IS NOT NULL
    AND CAST(r.begin_at AS DATE) <= make_date(CAST(y.year AS INTEGER), 7, 1)
    AND (r.end_at IS NULL OR CAST(r.end_at AS DATE) > make_date(CAST(y.year AS INTEGER), 7, 1))
),
died AS (SELECT DISTINCT person_id, year(died_at) AS year FROM certificates WHERE kind = 2 AND person_id IS NOT NULL AND died_at IS NOT NULL)
SELECT a.clinic_name, CAST(a.year AS INTEGER) AS year, count(*) AS attached, count(d.person_id) AS deaths, 1000.0 * count(d.person_id) / count(*) AS rate_per_1000
FROM att a LEFT JOIN died d ON d.person_id = a.person_id AND d.year = a.year
GROUP BY ALL
