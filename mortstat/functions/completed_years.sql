-- Completed years at death, against the stored age, and the working-age segment.
WITH @full_years
SELECT cert_id, full_years, stored_age,
  CASE WHEN full_years IS NULL OR stored_age IS NULL THEN NULL ELSE full_years <> stored_age END AS age_differs,
  CASE WHEN sex = 1 AND full_years >= 16 AND full_years < 60 THEN 'men'
       WHEN sex = 0 AND full_years >= 16 AND full_years < 55 THEN 'women' END AS segment
FROM ages
