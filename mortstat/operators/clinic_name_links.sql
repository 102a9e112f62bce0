-- Typed clinic names matched to facilities by a blank-, case- and ё-tolerant key.
WITH n AS (
  SELECT clinic_name, count(*) AS registrations,
    replace(upper(trim(regexp_replace(clinic_name, '\s+', ' ', 'g'))), 'Ё', 'Е') AS k
  FROM registrations WHERE clinic_name IS NOT NULL GROUP BY clinic_name
),
f AS (SELECT facility_id, replace(upper(trim(regexp_replace(full_name, '\s+', ' ', 'g'))), 'Ё', 'Е') AS k FROM facilities WHERE full_name IS NOT NULL)
SELECT n.clinic_name, count(f.facility_id) AS candidates, CASE WHEN count(f.facility_id) = 1 THEN min(f.facility_id) END AS facility_id, n.registrations
FROM n LEFT JOIN f ON f.k = n.k
GROUP BY n.clinic_name, n.registrations
