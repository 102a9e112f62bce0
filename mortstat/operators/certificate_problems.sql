-- Broken rules per certificate, one row each.
WITH @full_years, c AS (
  SELECT a.*, a.facility_id IN (SELECT facility_id FROM facilities) AS fac_known,
         a.cert_id IN (SELECT cert_id FROM causes WHERE slot IN (1, 2, 3)) AS has_chain
  FROM ages a
)
SELECT cert_id, 'no_person' AS problem FROM c WHERE person_id IS NULL
UNION ALL SELECT cert_id, 'no_death_time' FROM c WHERE died_at IS NULL
UNION ALL SELECT cert_id, 'born_after_death' FROM c WHERE CAST(born_at AS DATE) > CAST(died_at AS DATE)
UNION ALL SELECT cert_id, 'issued_before_death' FROM c WHERE CAST(issued_at AS DATE) < CAST(died_at AS DATE)
UNION ALL SELECT cert_id, 'age_differs' FROM c WHERE full_years <> stored_age
UNION ALL SELECT cert_id, 'unknown_facility' FROM c WHERE facility_id IS NULL OR NOT fac_known
UNION ALL SELECT cert_id, 'unknown_sex' FROM c WHERE sex IS NULL OR sex NOT IN (0, 1)
UNION ALL SELECT cert_id, 'unknown_kind' FROM c WHERE kind IS NULL OR kind NOT IN (2, 3)
UNION ALL SELECT cert_id, 'no_causes' FROM c WHERE NOT has_chain
