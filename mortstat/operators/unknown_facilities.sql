-- Facility ids used by certificates or stays that the facility list does not know.
SELECT 'certificates' AS table_name, facility_id, count(*) AS n_rows FROM certificates
WHERE facility_id IS NULL OR facility_id NOT IN (SELECT facility_id FROM facilities) GROUP BY facility_id
UNION ALL
SELECT 'hospital_stays', facility_id, count(*) FROM hospital_stays
WHERE facility_id IS NULL OR facility_id NOT IN (SELECT facility_id FROM facilities) GROUP BY facility_id
